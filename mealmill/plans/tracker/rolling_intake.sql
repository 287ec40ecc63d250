-- uses: daily_totals
SELECT d.user_id, d.day, d.total, count(*) FILTER (d.day - e.day < 7) AS logged_days,
       avg(e.total) FILTER (d.day - e.day < 7) AS avg_7d,
       d.total - max(e.total) FILTER (d.day - e.day = 1) AS day_change, sum(e.total) AS running_total
FROM daily_totals d JOIN daily_totals e ON e.user_id = d.user_id AND e.day <= d.day
GROUP BY d.user_id, d.day, d.total
