-- The unrounded resting energy and daily need of everyone with a profile, an analysis, an action or a log entry.
WITH users AS (
    SELECT user_id FROM user_profiles UNION SELECT user_id FROM meal_history
    UNION SELECT user_id FROM user_actions UNION SELECT user_id FROM calorie_log
), settings AS (
    SELECT user_id, coalesce(weight, 70) AS w, coalesce(height, 170) AS h, coalesce(age, 30)::DOUBLE AS a,
           if(coalesce(gender, 'Male') = 'Male', 5, -161) AS offset_kcal,
           CASE coalesce(activity, 'Moderate') WHEN 'Sedentary' THEN 1.2 WHEN 'Light' THEN 1.375
                WHEN 'Moderate' THEN 1.55 WHEN 'Active' THEN 1.725 WHEN 'Very Active' THEN 1.9 END::DOUBLE AS factor
    FROM users LEFT JOIN user_profiles USING (user_id)
)
SELECT user_id, CASE WHEN w >= 1 AND h >= 1 AND a >= 1 AND factor IS NOT NULL
                     THEN 10 * w + 6.25 * h - 5 * a + offset_kcal END AS bmr, bmr * factor AS tdee
FROM settings
