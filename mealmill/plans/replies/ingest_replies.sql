-- uses: corrected_replies
SELECT * EXCLUDE (match_type), match_type <> 'none' AS was_enriched
FROM corrected_replies
WHERE analysis_id NOT IN (SELECT analysis_id FROM meal_history)
