-- uses: first_by_name, verdict_scores
SELECT pair_id, c.user_id,
       coalesce(a.nutrients.calories, 'N/A') AS calories_1, coalesce(a.nutrients.protein, 'N/A') AS protein_1,
       coalesce(a.nutrients.carbs, 'N/A') AS carbs_1, coalesce(a.nutrients.fat, 'N/A') AS fat_1, a.shown AS score_1,
       coalesce(b.nutrients.calories, 'N/A') AS calories_2, coalesce(b.nutrients.protein, 'N/A') AS protein_2,
       coalesce(b.nutrients.carbs, 'N/A') AS carbs_2, coalesce(b.nutrients.fat, 'N/A') AS fat_2, b.shown AS score_2,
       CASE WHEN a.score IS NULL OR b.score IS NULL THEN NULL
            WHEN isnan(a.score) OR isnan(b.score) OR a.score = b.score THEN 'equal'
            WHEN a.score > b.score THEN 'first' ELSE 'second' END AS verdict
FROM comparisons c
JOIN first_by_name f1 ON f1.user_id = c.user_id AND f1.name = c.name_1
JOIN first_by_name f2 ON f2.user_id = c.user_id AND f2.name = c.name_2
JOIN verdict_scores a ON a.analysis_id = f1.analysis_id
JOIN verdict_scores b ON b.analysis_id = f2.analysis_id
