-- uses: lookup_foods
SELECT coalesce(lang, 'English') AS lang, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS analyses, count(*) FILTER (match_type = 'exact') AS exact_matches,
       count(*) FILTER (match_type = 'partial') AS partial_matches, count(*) FILTER (match_type = 'none') AS misses,
       (exact_matches + partial_matches) / analyses AS match_rate, count(DISTINCT matched_name) AS foods_hit
FROM meal_history JOIN lookup_foods USING (analysis_id) LEFT JOIN user_profiles USING (user_id)
GROUP BY 1, 2
