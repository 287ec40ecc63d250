SELECT cuisine, count(*) AS food_count,
       round(avg(COLUMNS('^(calories|protein|carbs|fat)$'))::DECIMAL(38, 10), 1)::DOUBLE AS "avg_\1",
       row_number() OVER (ORDER BY count(*) DESC, cuisine NULLS FIRST)::INTEGER AS rank_no
FROM foods
GROUP BY cuisine
