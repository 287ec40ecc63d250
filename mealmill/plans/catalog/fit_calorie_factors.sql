-- Cramer's rule on the normal equations.
WITH sums AS (
    SELECT [sum(protein * protein), sum(protein * carbs), sum(protein * fat)]::DOUBLE[3] AS p,
           [sum(carbs * protein), sum(carbs * carbs), sum(carbs * fat)]::DOUBLE[3] AS c,
           [sum(fat * protein), sum(fat * carbs), sum(fat * fat)]::DOUBLE[3] AS f,
           [sum(calories * protein), sum(calories * carbs), sum(calories * fat)]::DOUBLE[3] AS y
    FROM foods
    HAVING count(*) > 0
), factors AS (
    SELECT nullif(array_dot_product(p, array_cross_product(c, f)), 0) AS determinant,
           array_dot_product(y, array_cross_product(c, f)) / determinant AS kcal_per_protein,
           array_dot_product(p, array_cross_product(y, f)) / determinant AS kcal_per_carbs,
           array_dot_product(p, array_cross_product(c, y)) / determinant AS kcal_per_fat
    FROM sums
)
SELECT count(*) AS food_count, any_value(COLUMNS('^kcal_per_')),
       sqrt(avg((calories - kcal_per_protein * protein - kcal_per_carbs * carbs - kcal_per_fat * fat) ** 2))
           AS rms_error
FROM foods, factors
