WITH bars AS (
    SELECT analysis_id, unnest(['Protein', 'Carbs', 'Fat']) AS nutrient,
           unnest([nutrients_num.protein, nutrients_num.carbs, nutrients_num.fat]) AS number,
           trim(replace(unnest([nutrients.protein, nutrients.carbs, nutrients.fat]), 'g', ''), :white_space) AS text
    FROM meal_history
)
SELECT analysis_id, nutrient,
       CASE WHEN number IS NOT NULL THEN number WHEN text IS NULL THEN 0
            ELSE TRY_CAST(regexp_extract(translate(text, :digits), :whole_number) AS DOUBLE) END AS grams
FROM bars
QUALIFY count(*) FILTER (isfinite(grams)) OVER (PARTITION BY analysis_id) = 3
