-- uses: lookup_foods
SELECT h.analysis_id, h.name, h.health_score, matched_name, matched_name IS NOT NULL AS was_enriched,
       if(was_enriched, trunc(f.calories)::HUGEINT::VARCHAR, h.nutrients.calories) AS calories,
       if(was_enriched, f.protein || 'g', h.nutrients.protein) AS protein,
       if(was_enriched, f.carbs || 'g', h.nutrients.carbs) AS carbs,
       if(was_enriched, f.fat || 'g', h.nutrients.fat) AS fat,
       if(was_enriched, NULL, h.nutrients_num.calories) AS calories_num,
       if(was_enriched, f.allergens, h.allergens) AS allergens,
       if(was_enriched, f.cuisine, h.cuisine) AS cuisine
FROM meal_history h JOIN lookup_foods USING (analysis_id) LEFT JOIN foods f ON f.food_name = matched_name
