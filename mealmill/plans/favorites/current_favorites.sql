-- uses: favorite_presses
WITH listed AS (
    SELECT * FROM favorite_presses p
    WHERE action_type = 'favorite'
      AND NOT EXISTS (FROM favorite_presses r
                      WHERE r.action_type = 'unfavorite' AND r.user_id = p.user_id AND r.content = p.content
                        AND (r.ts, r.action_id) > (p.ts, p.action_id))
      AND NOT EXISTS (FROM user_actions c
                      WHERE c.action_type = 'clear_favorites' AND c.user_id = p.user_id
                        AND (c.ts, c.action_id) > (p.ts, p.action_id))
    QUALIFY row_number() OVER (PARTITION BY user_id, content ORDER BY ts, action_id) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY listed.ts, action_id) AS seq_no, analysis_id,
       listed.ts AS added_at, coalesce(name, 'Unknown') AS name, coalesce(short_description, '') AS short_description,
       coalesce(cuisine, '') AS cuisine, nutrients.calories AS calories, health_score
FROM listed JOIN meal_history USING (analysis_id, user_id)
