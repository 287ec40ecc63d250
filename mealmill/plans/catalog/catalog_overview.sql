SELECT count(*) AS total_foods, round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS avg_calories,
       round(max(calories)::DECIMAL(38, 10), 1)::DOUBLE AS max_calories,
       round(min(calories)::DECIMAL(38, 10), 1)::DOUBLE AS min_calories
FROM foods
