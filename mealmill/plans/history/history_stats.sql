-- uses: flatten_history, live_history
SELECT user_id, count(*) AS analyses, round(sum(calories)::DECIMAL(38, 10), 1)::DOUBLE AS total_calories,
       round(avg(calories)::DECIMAL(38, 10), 1)::DOUBLE AS avg_calories,
       round(avg(health_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_health_score,
       round(avg(protein)::DECIMAL(38, 10), 1)::DOUBLE AS avg_protein
FROM flatten_history SEMI JOIN live_history USING (analysis_id)
GROUP BY user_id
