-- uses: user_activity
SELECT * FROM user_activity ORDER BY user_id DESC LIMIT 200
