WITH facts AS (
    SELECT *, 4 * protein + 4 * carbs + 9 * fat AS macro_calories,
           count(*) OVER (PARTITION BY trim(lower(food_name), :white_space)) AS namesakes,
           [trim(lower(allergen), :white_space) FOR allergen IN allergens] AS listed
    FROM foods
), findings AS (
    SELECT food_name, unnest([
        CASE WHEN namesakes > 1 THEN 'name_clash' END,
        CASE WHEN calories < 0 OR protein < 0 OR carbs < 0 OR fat < 0 THEN 'negative_value' END,
        CASE WHEN abs(calories - macro_calories) > abs(macro_calories) / 4 THEN 'energy_mismatch' END,
        CASE WHEN trim(coalesce(cuisine, ''), :white_space) = '' THEN 'no_cuisine' END,
        CASE WHEN list_contains(listed, 'none') AND len([a FOR a IN listed IF a NOT IN ('none', '')]) > 0
             THEN 'allergen_conflict' END
    ]) AS issue, calories, macro_calories
    FROM facts
)
SELECT * FROM findings WHERE issue IS NOT NULL
