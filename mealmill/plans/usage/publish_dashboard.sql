-- uses: catalog_overview, cuisine_stats, top_foods, flatten_history, live_history
SELECT * FROM catalog_overview,
    (SELECT count(*) AS cuisines FROM cuisine_stats),
    (SELECT coalesce(list(food_name ORDER BY rank_no), []) AS top_names FROM top_foods WHERE metric = 'calories'),
    (SELECT count(*) AS analyses, round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS avg_meal_calories,
            round(avg(health_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_health_score
     FROM flatten_history SEMI JOIN live_history USING (analysis_id))
