-- uses: sessions_judged
SELECT * EXCLUDE (begun, finished, capacity) FROM sessions_judged WHERE reason IS NOT NULL
