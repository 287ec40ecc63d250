SELECT summary_id, analysis_id,
       CASE WHEN error_text IS NOT NULL THEN 'error' WHEN coalesce(summary_text, '') = '' THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN trim(summary_text, :white_space) END AS clean_text,
       row_number() OVER (PARTITION BY analysis_id ORDER BY s.ts DESC, summary_id DESC) = 1 AS is_latest, h.user_id,
       CASE WHEN h.user_id IS NULL THEN NULL WHEN lang IS NULL OR lang = 'English' THEN 'en'
            WHEN lang = 'Hindi' THEN 'hi' WHEN lang = 'Japanese' THEN 'ja' WHEN lang = 'French' THEN 'fr'
       END AS speech_code
FROM summaries s LEFT JOIN meal_history h USING (analysis_id) LEFT JOIN user_profiles p ON p.user_id = h.user_id
