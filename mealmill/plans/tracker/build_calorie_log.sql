SELECT DISTINCT action_id, a.user_id, a.ts, action_type AS entry_type,
       if(action_type = 'quick_add', amount::DOUBLE, coalesce(
           nutrients_num.calories,
           TRY_CAST(regexp_extract(translate(replace(nutrients.calories, ',', ''), :digits), '\d+') AS DOUBLE),
           0)) AS calories
FROM user_actions a LEFT JOIN meal_history h ON h.analysis_id = a.analysis_id AND h.user_id = a.user_id
WHERE action_type = 'quick_add' AND amount > 0 OR action_type = 'log_meal' AND h.analysis_id IS NOT NULL
