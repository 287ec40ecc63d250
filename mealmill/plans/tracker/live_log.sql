-- uses: log_entries, last_clears
SELECT e.* FROM log_entries e LEFT JOIN last_clears USING (user_id) WHERE log_cleared_at IS NULL OR ts > log_cleared_at
