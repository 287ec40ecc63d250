SELECT *, trim(lower(name), :white_space) AS dish, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start
FROM meal_history
WHERE dish <> ''
