-- uses: live_log
SELECT entry_id, user_id, ts, calories, row_number() OVER (PARTITION BY user_id ORDER BY ts, entry_id) AS seq_no
FROM live_log
