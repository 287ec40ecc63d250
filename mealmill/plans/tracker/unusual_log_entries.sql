WITH centred AS (
    SELECT *, median(calories) OVER (PARTITION BY user_id) AS user_median
    FROM (SELECT DISTINCT entry_id, user_id, calories FROM calorie_log WHERE calories IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
), scaled AS (
    SELECT *, median(abs(calories - user_median)) OVER (PARTITION BY user_id) AS user_mad FROM centred
)
SELECT *, (calories - user_median) / user_mad AS deviation
FROM scaled
WHERE user_mad > 0 AND abs(calories - user_median) > 6 * user_mad
