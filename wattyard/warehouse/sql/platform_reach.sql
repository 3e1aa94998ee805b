-- The exact counts that the sketches estimate.
-- uses: dws_sessions
SELECT platform, day AS charge_date, count(*) FILTER (s.charge_date = day) AS sessions,
    count(DISTINCT user_id) FILTER (s.charge_date = day) AS day_users,
    count(DISTINCT user_id) AS week_users
FROM (SELECT DISTINCT platform, charge_date AS day FROM dws_sessions)
JOIN dws_sessions s USING (platform)
WHERE s.charge_date BETWEEN day - 6 AND day
GROUP BY platform, day
