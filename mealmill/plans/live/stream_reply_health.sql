-- uses: parse_replies
SELECT (date_trunc('hour', ts AT TIME ZONE 'UTC') - to_hours(back)) AT TIME ZONE 'UTC' AS window_start,
       window_start + INTERVAL 6 HOURS AS window_end, count(*) AS reply_count,
       count(*) FILTER (reject_reason = 'no_json') AS no_json, count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
       count(*) FILTER (reject_reason = 'no_name') AS no_name, (no_json + bad_json + no_name) / count(*) AS reject_rate
FROM parse_replies, range(6) AS hours(back)
GROUP BY 1
