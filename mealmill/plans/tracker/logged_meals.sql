SELECT DISTINCT action_id, user_id, a.ts, analysis_id
FROM user_actions a JOIN meal_history USING (analysis_id, user_id)
WHERE action_type = 'log_meal'
