-- uses: reply_objects
WITH levels AS (
    SELECT '' AS parent, object, ['name', 'short_description', 'cuisine', 'ingredients', 'nutrients', 'allergens',
           'how_its_made', 'health_score', 'dietary_tags', 'health_benefits', 'health_concerns'] AS expected
    FROM reply_objects WHERE object IS NOT NULL
    UNION ALL
    SELECT 'nutrients', if(json_type(object, '$.nutrients') = 'OBJECT', object ->> 'nutrients', '{}'),
           ['calories', 'protein', 'carbs', 'fat']
    FROM reply_objects WHERE object IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(object) || expected)) AS field_name FROM levels
), typed AS (
    SELECT *, json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind FROM fields
)
SELECT parent, field_name,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       list_contains(expected, field_name) AS is_expected, count(*) AS reply_count
FROM typed
GROUP BY ALL
