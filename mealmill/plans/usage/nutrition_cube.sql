-- uses: flatten_history
WITH entries AS (
    SELECT f.*, coalesce(diet, 'None') AS diet, coalesce(gender, 'Male') AS gender,
           coalesce(activity, 'Moderate') AS activity
    FROM flatten_history f LEFT JOIN user_profiles USING (user_id)
)
SELECT diet, gender, activity, count(*) AS analyses, count(DISTINCT user_id) AS users, avg(calories) AS avg_calories,
       avg(protein) AS avg_protein, avg(health_score) AS avg_health_score
FROM entries
GROUP BY CUBE (diet, gender, activity)
HAVING count(*) > 0
