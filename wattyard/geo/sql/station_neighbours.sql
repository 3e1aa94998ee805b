-- uses: stations_in_reach
SELECT * FROM stations_in_reach WHERE rn <= 6
