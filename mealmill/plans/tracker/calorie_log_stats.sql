-- uses: live_log
SELECT user_id, count(*) AS entries, round(sum(calories)::DECIMAL(38, 10), 1)::DOUBLE AS total,
       round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS average,
       round(max(calories)::DECIMAL(38, 10), 1)::DOUBLE AS max_entry
FROM live_log
GROUP BY user_id
