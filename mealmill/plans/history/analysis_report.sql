SELECT analysis_id, coalesce(name, 'Unknown Food') AS name, coalesce(cuisine, 'Unknown') AS cuisine,
       coalesce(health_score, 'N/A') AS health_score, coalesce(short_description, '') AS short_description,
       coalesce(how_its_made, '') AS how_its_made,
       coalesce(list_aggregate(
           COLUMNS('^(ingredients|allergens|dietary_tags|health_benefits|health_concerns)$'), 'string_agg', ', '), ''),
       coalesce(len(allergens), 0) > 0 AS has_allergens,
       coalesce(len(health_benefits), 0) + coalesce(len(health_concerns), 0) > 0 AS has_insights
FROM meal_history
