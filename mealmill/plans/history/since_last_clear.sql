-- uses: last_clears, live_history, live_log
SELECT 'history' AS list_name, analysis_id AS item_id, user_id, ts, history_cleared_at AS cleared_at
FROM live_history LEFT JOIN last_clears USING (user_id)
UNION ALL
SELECT 'log', entry_id, user_id, ts, log_cleared_at FROM live_log LEFT JOIN last_clears USING (user_id)
