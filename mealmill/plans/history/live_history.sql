-- uses: last_clears
SELECT h.* FROM meal_history h LEFT JOIN last_clears USING (user_id)
WHERE history_cleared_at IS NULL OR ts > history_cleared_at
