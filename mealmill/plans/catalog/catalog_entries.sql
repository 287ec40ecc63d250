-- The entries of the catalog files that are accepted.
WITH well_formed AS (
    -- DuckDB tolerates trailing commas, NaN and Infinity, so they are looked for outside the strings.
    SELECT file_id, published_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body END AS body
    FROM catalog_files
), members AS (
    SELECT file_id, published_at, member.key AS food_name, member.value AS entry
    FROM well_formed, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY file_id, member.key ORDER BY member.id DESC) = 1
), typed AS (
    SELECT *, [TRY_CAST(regexp_extract(translate(trim(text, :white_space), :digits), :whole_number) AS DOUBLE)
               FOR text IN json_extract_string(entry, ['calories', 'protein', 'carbs', 'fat'])] AS numbers
    FROM members
)
SELECT file_id, published_at, food_name,
       numbers[1] AS calories, numbers[2] AS protein, numbers[3] AS carbs, numbers[4] AS fat,
       CASE coalesce(json_type(entry, '$.allergens'), 'MISSING')
           WHEN 'MISSING' THEN [] WHEN 'ARRAY' THEN json_extract_string(entry, '$.allergens[*]') END AS allergens,
       CASE WHEN json_exists(entry, '$.cuisine') THEN json_extract_string(entry, '$.cuisine') ELSE '' END AS cuisine
FROM typed
QUALIFY bool_and(len([n FOR n IN numbers IF isfinite(n)]) IS NOT DISTINCT FROM 4) OVER (PARTITION BY file_id)
