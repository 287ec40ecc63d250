-- uses: dish_entries, flatten_history
WITH mentions AS (
    SELECT dish, e.user_id, e.ts, calories FROM dish_entries e JOIN flatten_history USING (analysis_id)
    UNION ALL
    SELECT trim(lower(search_text), :white_space) AS dish, user_id, ts, NULL FROM searches WHERE dish <> ''
), demand AS (
    SELECT dish, count(calories) AS analysis_count, count(*) - count(calories) AS search_count,
           count(DISTINCT user_id) AS users, min(ts) AS first_seen, max(ts) AS last_seen,
           median(calories) FILTER (calories > 0) AS median_calories
    FROM mentions
    GROUP BY dish
)
SELECT * FROM demand ANTI JOIN (SELECT lower(food_name) AS lowered FROM foods) ON contains(lowered, dish)
