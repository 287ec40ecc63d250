WITH events AS (
    SELECT user_id, analysis_id, ts AS shown_at, 'analyzed' AS via, analysis_id AS event_id FROM meal_history
    UNION ALL
    SELECT user_id, analysis_id, ts, 'opened', action_id FROM user_actions WHERE action_type = 'open'
)
SELECT user_id, analysis_id, shown_at, via, name, nutrients.calories AS calories, health_score
FROM events JOIN meal_history USING (user_id, analysis_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY shown_at DESC, via = 'opened' DESC, event_id DESC) = 1
