-- uses: log_entries, energy_needs
WITH stats AS (
    SELECT user_id, day, count(*) AS entries, round(sum(calories)::DECIMAL(38, 10), 1)::DOUBLE AS total,
           round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS average,
           round(max(calories)::DECIMAL(38, 10), 1)::DOUBLE AS max_entry
    FROM log_entries
    GROUP BY user_id, day
)
SELECT stats.*, tdee, CASE WHEN tdee > total THEN 'remaining' WHEN tdee <= total THEN 'over' END AS status,
       trunc(abs(tdee - total))::BIGINT AS amount, CASE WHEN tdee > 0 THEN least(total / tdee, 1) END AS progress
FROM stats JOIN energy_needs USING (user_id)
