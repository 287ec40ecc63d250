WITH readings AS (
    SELECT analysis_id, [
        coalesce(if(v[1] IS NULL, TRY_CAST(regexp_extract(translate(replace(v[2], ',', ''), :digits), '\d+') AS BIGINT),
                    TRY_CAST(trunc(v[1]) AS BIGINT)), 0)
        FOR v IN list_zip([nutrients_num.calories, nutrients_num.protein, nutrients_num.carbs, nutrients_num.fat],
                          [nutrients.calories, nutrients.protein, nutrients.carbs, nutrients.fat])] AS n
    FROM meal_history
)
SELECT analysis_id, n[1] AS calories, n[2] AS protein, n[3] AS carbs, n[4] AS fat, n[1] || ' kcal' AS calories_label,
       n[2] || ' g' AS protein_label, n[3] || ' g' AS carbs_label, n[4] || ' g' AS fat_label
FROM readings
