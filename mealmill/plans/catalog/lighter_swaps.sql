SELECT f.food_name, f.cuisine, f.calories, s.food_name AS swap_name, s.calories AS swap_calories,
       s.protein AS swap_protein, f.calories - s.calories AS calories_saved
FROM foods f JOIN foods s ON s.cuisine = f.cuisine AND s.protein >= f.protein AND s.calories < f.calories
WHERE s.calories > 0 AND f.cuisine <> ''
QUALIFY row_number() OVER (PARTITION BY f.food_name ORDER BY s.calories, s.protein DESC, s.food_name) = 1
