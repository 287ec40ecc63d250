-- uses: live_history, current_favorites, calorie_log_stats
WITH users AS (
    SELECT user_id FROM user_profiles UNION SELECT user_id FROM meal_history
    UNION SELECT user_id FROM user_actions UNION SELECT user_id FROM calorie_log
)
SELECT user_id, (SELECT count(*) FROM live_history h WHERE h.user_id = users.user_id) AS analyses,
       (SELECT count(*) FROM current_favorites f WHERE f.user_id = users.user_id) AS favorites,
       trunc(coalesce(total, 0))::BIGINT AS calories_logged, average AS avg_entry
FROM users LEFT JOIN calorie_log_stats USING (user_id)
