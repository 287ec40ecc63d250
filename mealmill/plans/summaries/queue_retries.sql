-- uses: parse_replies, live_history, clean_summaries
WITH items AS (
    SELECT 'recognition' AS call_type, upload_id AS item_id, user_id FROM uploads
    WHERE regexp_matches(lower(file_name), '\.(jpg|jpeg|png)$') AND size_bytes <= 20971520 AND octet_length(content) > 0
    UNION ALL
    SELECT 'summary', analysis_id, user_id FROM live_history
), tries AS (
    SELECT DISTINCT 'recognition' AS call_type, upload_id AS item_id, r.ts, analysis_id AS id,
           coalesce(reject_reason, 'ok') AS result
    FROM replies r JOIN parse_replies USING (analysis_id)
    UNION ALL
    SELECT 'summary', s.analysis_id, ts, summary_id, status FROM summaries s JOIN clean_summaries USING (summary_id)
)
SELECT call_type, item_id, user_id, count(id) AS attempts, max(ts) AS last_attempt_at,
       coalesce(arg_max(result, (ts, id)), 'unanswered') AS reason, coalesce(any_value(lang), 'English') AS lang
FROM items LEFT JOIN tries USING (call_type, item_id) LEFT JOIN user_profiles USING (user_id)
GROUP BY call_type, item_id, user_id
HAVING reason <> 'ok' AND (call_type = 'summary' OR count(*) FILTER (result = 'ok') = 0)
