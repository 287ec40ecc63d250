-- uses: dish_entries
WITH weeks AS (
    SELECT week_start, dish, count(DISTINCT user_id) AS users, count(*) AS analyses FROM dish_entries GROUP BY ALL
)
SELECT w.week_start,
       row_number() OVER (PARTITION BY w.week_start ORDER BY w.users DESC, w.analyses DESC, w.dish)::INTEGER AS rank_no,
       w.dish, w.users, w.analyses, coalesce(p.users, 0) AS previous_users
FROM weeks w LEFT JOIN weeks p ON p.dish = w.dish AND p.week_start = w.week_start - 7
QUALIFY rank_no <= 10
