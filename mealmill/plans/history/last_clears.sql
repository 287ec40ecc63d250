-- When each user last cleared their history and their log.
SELECT user_id, max(ts) FILTER (action_type = 'clear_history') AS history_cleared_at,
       max(ts) FILTER (action_type = 'clear_log') AS log_cleared_at
FROM user_actions
GROUP BY user_id
