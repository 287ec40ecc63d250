-- uses: catalog_entries
WITH statements AS (
    SELECT *, (calories, protein, carbs, fat, allergens, cuisine) AS said
    FROM (SELECT * FROM catalog_entries UNION ALL BY NAME SELECT * FROM foods)
    QUALIFY row_number() OVER (PARTITION BY food_name, published_at ORDER BY file_id DESC) = 1
), changes AS (
    SELECT * FROM statements
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY food_name ORDER BY published_at NULLS FIRST)
)
SELECT food_name, (row_number() OVER by_time)::INT AS version_no, calories, protein, carbs, fat, allergens, cuisine,
       file_id, published_at AS valid_from, lead(published_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY food_name ORDER BY published_at NULLS FIRST)
