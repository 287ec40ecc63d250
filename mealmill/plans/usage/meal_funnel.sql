WITH entries AS (
    SELECT h.analysis_id, (h.ts AT TIME ZONE 'UTC')::DATE AS day, list(action_type) AS followers,
           min(epoch_us(a.ts) - epoch_us(h.ts)) FILTER (action_type = 'log_meal') / 1e6 AS seconds_to_log
    FROM meal_history h LEFT JOIN user_actions a
      ON a.analysis_id = h.analysis_id AND a.user_id = h.user_id AND a.ts BETWEEN h.ts AND h.ts + INTERVAL 24 HOURS
    GROUP BY 1, 2
)
SELECT day, count(*) AS analyses, count(*) FILTER ('open' IN followers) AS opened,
       count(*) FILTER ('favorite' IN followers) AS favorited, count(*) FILTER ('log_meal' IN followers) AS logged,
       avg(seconds_to_log) AS avg_seconds_to_log
FROM entries
GROUP BY day
