-- uses: live_history
SELECT analysis_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, analysis_id) AS seq_no,
       row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, analysis_id DESC) AS display_no,
       name, nutrients.calories AS calories, health_score
FROM live_history
