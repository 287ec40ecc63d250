-- uses: live_history
WITH lists AS (SELECT user_id, list(name ORDER BY ts, analysis_id) AS names FROM live_history GROUP BY user_id)
SELECT user_id, names[1] AS name_1, names[least(2, len(names))] AS name_2
FROM lists
WHERE name_1 <> '' AND name_2 <> ''
