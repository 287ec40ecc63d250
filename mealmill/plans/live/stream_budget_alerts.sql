-- uses: log_entries, energy_needs
WITH sums AS (
    SELECT *, sum(calories) OVER (PARTITION BY user_id, day ORDER BY ts, entry_id) AS so_far FROM log_entries
)
SELECT user_id, day, entry_id, ts, round(so_far::DECIMAL(38, 10), 1)::DOUBLE AS running_total, tdee
FROM sums JOIN energy_needs USING (user_id)
WHERE running_total >= tdee
QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY ts, entry_id) = 1
