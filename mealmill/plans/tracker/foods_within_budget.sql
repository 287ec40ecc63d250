-- uses: calorie_budget
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY protein DESC, calories, food_name)::INTEGER AS rank_no,
       remaining, food_name, calories, protein
FROM calorie_budget JOIN foods ON calories > 0 AND calories <= remaining
WHERE status = 'remaining'
QUALIFY rank_no <= 3
