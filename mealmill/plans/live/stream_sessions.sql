WITH gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM user_actions)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       count(*) FILTER (action_type IN ('log_meal', 'quick_add')) AS log_presses
FROM numbered
GROUP BY user_id, session_no
