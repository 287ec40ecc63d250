-- uses: matched_replies
WITH pairs AS (
    SELECT match_type, unnest(['calories', 'protein', 'carbs', 'fat']) AS nutrient, unnest(estimates) AS estimate,
           unnest([food.calories, food.protein, food.carbs, food.fat]) AS verified
    FROM matched_replies
    WHERE match_type <> 'none'
)
SELECT match_type, nutrient, count(*) AS estimates, avg(estimate - verified) AS mean_error,
       avg(abs(estimate - verified)) AS mean_abs_error, sqrt(avg((estimate - verified) ** 2)) AS rms_error
FROM pairs
WHERE estimate > 0
GROUP BY ALL
