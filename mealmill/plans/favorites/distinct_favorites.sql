-- uses: favorite_presses
SELECT user_id, action_id, analysis_id, p.ts AS added_at, name, health_score,
       count(*) OVER (PARTITION BY user_id, content) AS adds
FROM favorite_presses p JOIN meal_history USING (analysis_id, user_id)
WHERE action_type = 'favorite'
QUALIFY row_number() OVER (PARTITION BY user_id, content ORDER BY p.ts, action_id) = 1
