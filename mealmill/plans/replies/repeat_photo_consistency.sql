-- uses: matched_replies
SELECT min(upload_id) AS upload_id, count(DISTINCT upload_id) AS upload_count, count(*) AS reply_count,
       count(DISTINCT nullif(key, '')) AS dishes, min(estimates[1]) FILTER (estimates[1] > 0) AS min_calories,
       max(estimates[1]) FILTER (estimates[1] > 0) AS max_calories
FROM matched_replies JOIN uploads USING (upload_id)
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) >= 2
