-- uses: daily_totals, accepted_edits
WITH days AS (
    SELECT d.user_id, day, rounded_total AS total,
           coalesce(arg_max(e.weight, (ts, edit_id)), any_value(p.weight), 70) AS weight,
           coalesce(arg_max(e.height, (ts, edit_id)), any_value(p.height), 170) AS height,
           coalesce(arg_max(e.age, (ts, edit_id)), any_value(p.age), 30)::DOUBLE AS age,
           coalesce(arg_max(e.gender, (ts, edit_id)), any_value(p.gender), 'Male') AS gender,
           coalesce(arg_max(e.activity, (ts, edit_id)), any_value(p.activity), 'Moderate') AS activity
    FROM daily_totals d
    LEFT JOIN user_profiles p ON p.user_id = d.user_id
    LEFT JOIN accepted_edits e ON e.user_id = d.user_id AND (ts AT TIME ZONE 'UTC')::DATE <= day
    GROUP BY d.user_id, day, rounded_total
)
SELECT user_id, day, total, weight, activity,
       CASE WHEN weight >= 1 AND height >= 1 AND age >= 1
            THEN 10 * weight + 6.25 * height - 5 * age + if(gender = 'Male', 5, -161) END
       * CASE activity WHEN 'Sedentary' THEN 1.2 WHEN 'Light' THEN 1.375 WHEN 'Moderate' THEN 1.55
                       WHEN 'Active' THEN 1.725 WHEN 'Very Active' THEN 1.9 END::DOUBLE AS tdee,
       CASE WHEN tdee > total THEN 'remaining' WHEN tdee <= total THEN 'over' END AS status,
       trunc(abs(tdee - total))::BIGINT AS amount
FROM days
