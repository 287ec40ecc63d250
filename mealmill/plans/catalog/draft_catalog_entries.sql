-- uses: dish_entries, flatten_history, missing_foods
WITH ballots AS (
    SELECT dish, e.user_id, calories, protein, carbs, fat, trim(e.cuisine, :white_space) AS cuisine, allergens
    FROM dish_entries e JOIN flatten_history USING (analysis_id)
    WHERE calories > 0 AND dish IN (SELECT dish FROM missing_foods)
    QUALIFY row_number() OVER (PARTITION BY dish, e.user_id ORDER BY e.ts DESC, analysis_id DESC) = 1
), drafts AS (
    SELECT dish, count(*) AS votes, median(calories) AS calories,
           coalesce(median(protein) FILTER (protein > 0), 0) AS protein,
           coalesce(median(carbs) FILTER (carbs > 0), 0) AS carbs, coalesce(median(fat) FILTER (fat > 0), 0) AS fat
    FROM ballots GROUP BY dish HAVING votes >= 3
), warnings AS (
    SELECT dish, trim(lower(given), :white_space) AS allergen, count(DISTINCT user_id) AS mentions
    FROM (SELECT dish, user_id, unnest(allergens) AS given FROM ballots)
    WHERE allergen NOT IN ('', 'none') GROUP BY ALL
), cuisines AS (
    SELECT dish, cuisine FROM ballots WHERE cuisine <> '' GROUP BY dish, cuisine
    QUALIFY row_number() OVER (PARTITION BY dish ORDER BY count(*) DESC, cuisine) = 1
)
SELECT dish AS food_name, votes, calories, protein, carbs, fat,
       coalesce((SELECT list(allergen ORDER BY allergen) FROM warnings w
                 WHERE w.dish = d.dish AND 2 * mentions >= votes), ['None']) AS allergens,
       coalesce(cuisine, '') AS cuisine
FROM drafts d LEFT JOIN cuisines USING (dish)
