-- uses: first_by_name, flatten_history
WITH sides AS (
    SELECT c.*, unnest(['Calories', 'Protein', 'Carbs', 'Fat', 'Health Score']) AS nutrient,
           unnest([1, 2, 3, 4, 5]) AS seq_no,
           unnest([a.calories, a.protein, a.carbs, a.fat, a.health_score]) AS value_1,
           unnest([b.calories, b.protein, b.carbs, b.fat, b.health_score]) AS value_2
    FROM comparisons c
    JOIN first_by_name f1 ON f1.user_id = c.user_id AND f1.name = c.name_1
    JOIN first_by_name f2 ON f2.user_id = c.user_id AND f2.name = c.name_2
    JOIN flatten_history a ON a.analysis_id = f1.analysis_id
    JOIN flatten_history b ON b.analysis_id = f2.analysis_id
)
SELECT *, printf('%.1f', value_2 - value_1)::DOUBLE AS difference FROM sides
