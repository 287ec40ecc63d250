-- Each entry's score as a comparison shows it and as it reads it.
SELECT analysis_id, nutrients,
       if(health_score IS NULL AND NOT coalesce(list_contains(json_keys, 'health_score'), false),
          '0', health_score) AS shown,
       TRY_CAST(regexp_extract(translate(trim(shown, :white_space), :digits),
                               :whole_number || '|(?i)^[+-]?(nan|inf|infinity)$') AS DOUBLE) AS score
FROM meal_history
