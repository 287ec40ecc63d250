-- uses: calorie_log_stats, energy_needs
SELECT user_id, total, tdee, tdee - total AS remaining,
       CASE WHEN remaining > 0 THEN 'remaining' WHEN remaining <= 0 THEN 'over' END AS status,
       trunc(abs(remaining))::BIGINT AS amount, CASE WHEN tdee > 0 THEN least(total / tdee, 1) END AS progress
FROM calorie_log_stats JOIN energy_needs USING (user_id)
