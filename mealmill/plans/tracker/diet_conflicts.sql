-- uses: logged_meals, enrich_analyses
SELECT action_id, user_id, analysis_id, diet, was_enriched, list_sort(list_intersect(
           [trim(lower(allergen), :white_space) FOR allergen IN allergens],
           CASE diet WHEN 'Vegan' THEN ['dairy', 'egg', 'fish', 'shellfish']
                     WHEN 'Vegetarian' THEN ['fish', 'shellfish']
                     WHEN 'Gluten-Free' THEN ['gluten'] WHEN 'Dairy-Free' THEN ['dairy'] ELSE [] END)) AS conflicts
FROM logged_meals JOIN enrich_analyses USING (analysis_id) JOIN user_profiles USING (user_id)
WHERE len(conflicts) > 0
