-- uses: sessions_clean
SELECT station_id, capacity, min(created) AS opened, max(ended) AS closed
FROM sessions_clean GROUP BY ALL
