WITH readings AS (
    SELECT *, [TRY_CAST(regexp_extract(translate(replace(text, ',', ''), :digits), '\d+(\.\d+)?') AS DOUBLE)
               FOR text IN [nutrients.calories, nutrients.protein, nutrients.carbs, nutrients.fat]] AS numbers,
           TRY_CAST(regexp_extract(translate(trim(health_score, :white_space), :digits), :whole_number) AS DOUBLE)
               AS score
    FROM meal_history
)
SELECT analysis_id, user_id, ts, coalesce(name, 'Unknown') AS name,
       coalesce(nutrients_num.calories, numbers[1], 0) AS calories,
       coalesce(nutrients_num.protein, numbers[2], 0) AS protein,
       coalesce(nutrients_num.carbs, numbers[3], 0) AS carbs,
       coalesce(nutrients_num.fat, numbers[4], 0) AS fat,
       if(isfinite(score), score, 0) AS health_score, coalesce(cuisine, '') AS cuisine
FROM readings
