WITH keyed AS (
    SELECT search_id, trim(lower(search_text), :white_space) AS key FROM searches WHERE search_text <> ''
), answers AS (
    SELECT key, row_number() OVER (PARTITION BY key ORDER BY food_name)::INTEGER AS rank_no, f.* EXCLUDE (lowered)
    FROM (SELECT DISTINCT key FROM keyed)
    JOIN (SELECT *, lower(food_name) AS lowered FROM foods) f ON contains(lowered, key)
    QUALIFY rank_no <= 8
)
SELECT * EXCLUDE (key) FROM keyed JOIN answers USING (key)
