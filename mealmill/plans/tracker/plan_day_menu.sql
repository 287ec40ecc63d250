-- uses: first_by_name, flatten_history, energy_needs
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY health_score DESC, calories DESC, analysis_id) AS turn
    FROM flatten_history SEMI JOIN first_by_name USING (analysis_id)
    WHERE calories > 0
), walk AS (
    SELECT user_id, 0::BIGINT AS turn, false AS is_taken, trunc(tdee) AS budget_left
    FROM energy_needs WHERE tdee IS NOT NULL
    UNION ALL
    SELECT c.user_id, c.turn, calories <= budget_left, budget_left - if(calories <= budget_left, calories, 0)
    FROM walk JOIN candidates c ON c.user_id = walk.user_id AND c.turn = walk.turn + 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY turn) AS seq_no, analysis_id, name, calories,
       health_score, budget_left
FROM walk JOIN candidates USING (user_id, turn)
WHERE is_taken
