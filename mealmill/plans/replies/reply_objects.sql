-- Each reply once, with the text between its outermost braces and, if that is strict JSON, the object.
-- DuckDB tolerates trailing commas, NaN and Infinity, so they are looked for outside the strings.
SELECT analysis_id, user_id, upload_id, ts, regexp_extract(coalesce(raw_text, ''), '(?s)\{.*\}') AS span,
       CASE WHEN json_valid(span)
             AND NOT regexp_matches(regexp_replace(span, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN span END AS object
FROM (SELECT DISTINCT * FROM replies)
