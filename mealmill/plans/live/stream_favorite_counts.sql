-- uses: current_favorites, dish_entries
SELECT dish, count(*) AS favorites, count(DISTINCT user_id) AS users
FROM current_favorites JOIN dish_entries USING (analysis_id, user_id)
GROUP BY dish
