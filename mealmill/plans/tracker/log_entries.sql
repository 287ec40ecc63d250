SELECT DISTINCT entry_id, user_id, ts, (ts AT TIME ZONE 'UTC')::DATE AS day, coalesce(calories, 0) AS calories
FROM calorie_log
