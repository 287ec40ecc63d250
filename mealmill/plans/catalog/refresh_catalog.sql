-- uses: catalog_entries
WITH winners AS (
    SELECT * FROM catalog_entries
    QUALIFY row_number() OVER (PARTITION BY food_name ORDER BY published_at DESC, file_id DESC) = 1
)
SELECT w.food_name, w.calories, w.protein, w.carbs, w.fat, w.allergens, w.cuisine, w.file_id,
       CASE WHEN f.food_name IS NULL THEN 'inserted'
            WHEN (w.calories, w.protein, w.carbs, w.fat, w.allergens, w.cuisine)
                 IS DISTINCT FROM (f.calories, f.protein, f.carbs, f.fat, f.allergens, f.cuisine) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM winners w LEFT JOIN foods f ON f.food_name = w.food_name
UNION ALL
SELECT *, NULL, 'unchanged' FROM foods WHERE food_name NOT IN (SELECT food_name FROM winners)
