-- uses: matched_replies
WITH sets AS (
    SELECT [trim(lower(a), :white_space) FOR a IN food.allergens IF a IS NOT NULL] AS verified,
           [trim(lower(a), :white_space) FOR a IN coalesce(allergens, []) IF a IS NOT NULL] AS claimed
    FROM matched_replies LEFT JOIN user_profiles USING (user_id)
    WHERE match_type = 'exact' AND food.allergens IS NOT NULL AND coalesce(lang, 'English') = 'English'
), mentions AS (
    SELECT *, unnest(list_distinct(verified || claimed)) AS allergen FROM sets
)
SELECT allergen, count(*) FILTER (allergen IN verified AND allergen IN claimed) AS confirmed,
       count(*) FILTER (allergen NOT IN claimed) AS missed, count(*) FILTER (allergen NOT IN verified) AS invented,
       missed / nullif(confirmed + missed, 0) AS miss_rate
FROM mentions
WHERE allergen NOT IN ('', 'none')
GROUP BY allergen
