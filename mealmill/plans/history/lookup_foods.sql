WITH keyed AS (
    SELECT analysis_id, name, trim(lower(nullif(name, '')), :white_space) AS key FROM meal_history
), winners AS (
    SELECT key, food_name, calories, if(lowered = key, 'exact', 'partial') AS kind
    FROM (SELECT DISTINCT key FROM keyed)
    JOIN (SELECT *, lower(food_name) AS lowered FROM foods) ON contains(lowered, key)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY lowered <> key, length(food_name), food_name) = 1
)
SELECT analysis_id, name, coalesce(kind, 'none') AS match_type, food_name AS matched_name, calories
FROM keyed LEFT JOIN winners USING (key)
