-- uses: last_clears, live_history, current_analysis
WITH marked AS (
    SELECT analysis_id, user_id FROM user_actions a
    WHERE action_type IN ('favorite', 'unfavorite') AND NOT EXISTS (
        FROM user_actions c
        WHERE c.action_type = 'clear_favorites' AND c.user_id = a.user_id AND (c.ts, c.action_id) > (a.ts, a.action_id))
), logged AS (
    SELECT analysis_id, user_id FROM user_actions JOIN last_clears USING (user_id)
    WHERE action_type = 'log_meal' AND (log_cleared_at IS NULL OR ts > log_cleared_at)
), outcomes AS (
    SELECT analysis_id, user_id, (SELECT count(*) FROM summaries s WHERE s.analysis_id = h.analysis_id) AS attempts,
           CASE WHEN analysis_id IN (SELECT analysis_id FROM live_history) THEN 'live'
                WHEN EXISTS (FROM marked m WHERE m.analysis_id = h.analysis_id AND m.user_id = h.user_id)
                    THEN 'favorite'
                WHEN analysis_id IN (SELECT analysis_id FROM current_analysis) THEN 'current'
                WHEN EXISTS (FROM logged l WHERE l.analysis_id = h.analysis_id AND l.user_id = h.user_id)
                    THEN 'logged'
                ELSE 'purged' END AS outcome
    FROM meal_history h
)
SELECT analysis_id, user_id, outcome, if(outcome = 'purged', attempts, 0) AS summaries_removed,
       attempts - summaries_removed AS summaries_left
FROM outcomes
