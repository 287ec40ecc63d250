-- uses: parse_replies, reply_objects
-- The accepted replies with their four estimates as numbers, and their catalog food if they have one.
WITH keyed AS (
    SELECT p.*, upload_id, trim(lower(nullif(name, '')), :white_space) AS key, [
        coalesce(v[1], TRY_CAST(regexp_extract(translate(replace(v[2], ',', ''), :digits), '\d+(\.\d+)?') AS DOUBLE), 0)
        FOR v IN list_zip([calories_num, protein_num, carbs_num, fat_num], [calories, protein, carbs, fat])
    ] AS estimates
    FROM parse_replies p JOIN reply_objects USING (analysis_id)
    WHERE reject_reason IS NULL
), winners AS (
    SELECT key, food, if(lowered = key, 'exact', 'partial') AS kind
    FROM (SELECT DISTINCT key FROM keyed)
    JOIN (SELECT foods AS food, lower(food_name) AS lowered FROM foods) ON contains(lowered, key)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY lowered <> key, length(food.food_name), food.food_name) = 1
)
SELECT keyed.*, food, coalesce(kind, 'none') AS match_type FROM keyed LEFT JOIN winners USING (key)
