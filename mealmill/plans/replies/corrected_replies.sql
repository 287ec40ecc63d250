-- uses: matched_replies
SELECT analysis_id, user_id, upload_id, ts, (ts AT TIME ZONE 'UTC')::DATE AS day, name, health_score,
       if(match_type = 'none', calories, trunc(food.calories)::HUGEINT::VARCHAR) AS calories,
       if(match_type = 'none', protein, food.protein || 'g') AS protein,
       if(match_type = 'none', carbs, food.carbs || 'g') AS carbs,
       if(match_type = 'none', fat, food.fat || 'g') AS fat,
       if(match_type = 'none', allergens, food.allergens) AS allergens,
       if(match_type = 'none', cuisine, food.cuisine) AS cuisine,
       food.food_name AS matched_name, match_type
FROM matched_replies
