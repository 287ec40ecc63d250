-- uses: log_entries
SELECT user_id, day, sum(calories) AS total, round(total::DECIMAL(38, 10), 1)::DOUBLE AS rounded_total
FROM log_entries
GROUP BY user_id, day
