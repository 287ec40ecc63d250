-- Each add and removal once, with the content of the user's own analysis that it names.
SELECT DISTINCT action_id, user_id, a.ts, action_type, analysis_id,
       to_json([to_json([name, short_description, cuisine, how_its_made, health_score]),
                to_json([ingredients, allergens, dietary_tags, health_benefits, health_concerns]),
                to_json(nutrients), to_json(nutrients_num)])::VARCHAR AS content
FROM user_actions a JOIN meal_history USING (analysis_id, user_id)
WHERE action_type IN ('favorite', 'unfavorite')
