WITH amounts AS (
    SELECT metric, food_name, cuisine,
           CASE metric WHEN 'protein' THEN protein WHEN 'carbs' THEN carbs WHEN 'fat' THEN fat
                       ELSE calories END AS amount
    FROM foods, unnest(['calories', 'protein', 'carbs', 'fat', 'sugar']) AS requests(metric)
)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY amount DESC, food_name)::INTEGER AS rank_no,
       food_name, cuisine, amount
FROM amounts
QUALIFY rank_no <= 8
