-- uses: refresh_catalog
WITH keyed AS (
    SELECT *, trim(lower(nullif(name, '')), :white_space) AS key FROM meal_history
), verified AS (
    SELECT key, food_name, trunc(calories)::HUGEINT::VARCHAR AS calories, protein || 'g' AS protein,
           carbs || 'g' AS carbs, fat || 'g' AS fat, allergens, cuisine
    FROM (SELECT DISTINCT key FROM keyed)
    JOIN (SELECT *, lower(food_name) AS lowered FROM refresh_catalog) ON contains(lowered, key)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY lowered <> key, length(food_name), food_name) = 1
)
SELECT analysis_id, user_id, food_name AS matched_name, h.nutrients.calories AS old_calories,
       v.* EXCLUDE (key, food_name)
FROM keyed h JOIN verified v ON v.key = h.key
WHERE (v.calories, v.protein, v.carbs, v.fat, v.allergens, v.cuisine) IS DISTINCT FROM
      (h.nutrients.calories, h.nutrients.protein, h.nutrients.carbs, h.nutrients.fat, h.allergens, h.cuisine)
