WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week
    FROM (SELECT user_id, ts FROM meal_history UNION ALL SELECT user_id, ts FROM calorie_log)
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
