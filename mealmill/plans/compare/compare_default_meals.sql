-- uses: default_pairs, first_by_name, flatten_history, verdict_scores
WITH dishes AS (
    SELECT f.*, score FROM flatten_history f JOIN verdict_scores USING (analysis_id)
    WHERE analysis_id IN (SELECT analysis_id FROM first_by_name)
)
SELECT p.*, a.analysis_id AS analysis_id_1, b.analysis_id AS analysis_id_2,
       printf('%.1f', b.calories - a.calories)::DOUBLE AS calories_diff,
       printf('%.1f', b.protein - a.protein)::DOUBLE AS protein_diff,
       printf('%.1f', b.carbs - a.carbs)::DOUBLE AS carbs_diff,
       printf('%.1f', b.fat - a.fat)::DOUBLE AS fat_diff,
       printf('%.1f', b.health_score - a.health_score)::DOUBLE AS score_diff,
       CASE WHEN a.score IS NULL OR b.score IS NULL THEN NULL
            WHEN isnan(a.score) OR isnan(b.score) OR a.score = b.score THEN 'equal'
            WHEN a.score > b.score THEN 'first' ELSE 'second' END AS verdict
FROM default_pairs p
JOIN dishes a ON a.user_id = p.user_id AND a.name = p.name_1
JOIN dishes b ON b.user_id = p.user_id AND b.name = p.name_2
