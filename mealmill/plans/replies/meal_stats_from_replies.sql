-- uses: matched_replies
WITH meals AS (
    SELECT user_id, match_type, coalesce(abs(trunc(food.calories)), estimates[1]) AS calories,
           coalesce(abs(food.protein), estimates[2]) AS protein,
           TRY_CAST(regexp_extract(translate(trim(health_score, :white_space), :digits), :whole_number) AS DOUBLE)
               AS score
    FROM matched_replies
)
SELECT user_id, count(*) AS analyses, count(*) FILTER (match_type <> 'none') AS enriched,
       round(sum(calories)::DECIMAL(38, 10), 1)::DOUBLE AS total_calories,
       round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS avg_calories,
       round(avg(protein)::DECIMAL(38, 10), 1)::DOUBLE AS avg_protein,
       round(avg(if(isfinite(score), score, 0))::DECIMAL(38, 10), 1)::DOUBLE AS avg_health_score
FROM meals
GROUP BY user_id
