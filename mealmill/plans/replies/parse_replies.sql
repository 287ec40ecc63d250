-- uses: reply_objects
WITH checked AS (
    SELECT *, CASE WHEN span = '' THEN 'no_json' WHEN object IS NULL THEN 'bad_json'
                   WHEN NOT json_exists(object, '$.name') THEN 'no_name' END AS reject_reason,
           if(reject_reason IS NULL, object, NULL) AS o
    FROM reply_objects
), fields AS (
    SELECT *,
           [if(json_type(o, '$.' || k) = 'ARRAY', json_extract_string(o, '$.' || k)::JSON ->> '$[*]', NULL)
            FOR k IN ['ingredients', 'allergens', 'dietary_tags', 'health_benefits', 'health_concerns']] AS lists,
           ['$.nutrients.' || k FOR k IN ['calories', 'protein', 'carbs', 'fat']] AS paths
    FROM checked
), nutrients AS (
    SELECT *, [json_extract_string(o, p) FOR p IN paths] AS texts,
           [if(json_type(o, p) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), json_extract_string(o, p), NULL)::DOUBLE
            FOR p IN paths] AS numbers
    FROM fields
)
SELECT analysis_id, user_id, ts, reject_reason, o ->> 'name' AS name, o ->> 'short_description' AS short_description,
       o ->> 'cuisine' AS cuisine, lists[1] AS ingredients,
       texts[1] AS calories, texts[2] AS protein, texts[3] AS carbs, texts[4] AS fat,
       numbers[1] AS calories_num, numbers[2] AS protein_num, numbers[3] AS carbs_num, numbers[4] AS fat_num,
       lists[2] AS allergens, o ->> 'how_its_made' AS how_its_made, o ->> 'health_score' AS health_score,
       lists[3] AS dietary_tags, lists[4] AS health_benefits, lists[5] AS health_concerns
FROM nutrients
