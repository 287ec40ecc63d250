-- uses: live_history
SELECT user_id, name, analysis_id, ts, count(*) OVER (PARTITION BY user_id, name) AS entries
FROM live_history
WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, name ORDER BY ts, analysis_id) = 1
