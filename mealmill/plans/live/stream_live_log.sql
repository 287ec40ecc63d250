-- uses: calorie_log_stats, last_clears
SELECT user_id, log_cleared_at AS cleared_at, coalesce(entries, 0) AS entries, coalesce(total, 0) AS total
FROM calorie_log_stats FULL JOIN (FROM last_clears WHERE log_cleared_at IS NOT NULL) USING (user_id)
