-- uses: logged_meals, lookup_foods, flatten_history
WITH weeks AS (
    -- Verified grams are stored as text and read back without their sign.
    SELECT m.user_id, date_trunc('week', m.ts AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS meals,
           sum(coalesce(abs(f.protein), h.protein)) AS protein, sum(coalesce(abs(f.carbs), h.carbs)) AS carbs,
           sum(coalesce(abs(f.fat), h.fat)) AS fat
    FROM logged_meals m JOIN flatten_history h USING (analysis_id) JOIN lookup_foods USING (analysis_id)
    LEFT JOIN foods f ON f.food_name = matched_name
    GROUP BY ALL
)
SELECT * EXCLUDE (energy), 4 * protein / energy AS protein_share, 4 * carbs / energy AS carbs_share,
       9 * fat / energy AS fat_share
FROM (SELECT *, nullif(greatest(4 * protein + 4 * carbs + 9 * fat, 0), 0) AS energy FROM weeks)
