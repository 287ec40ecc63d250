SELECT u.upload_id, u.user_id, count(DISTINCT r.analysis_id) AS answers,
       arg_min(r.analysis_id, (r.ts, r.analysis_id)) AS analysis_id,
       min(epoch_us(r.ts) - epoch_us(u.ts)) AS latency_micros
FROM uploads u LEFT JOIN replies r ON r.upload_id = u.upload_id AND r.ts BETWEEN u.ts AND u.ts + INTERVAL 10 MINUTES
GROUP BY u.upload_id, u.user_id
