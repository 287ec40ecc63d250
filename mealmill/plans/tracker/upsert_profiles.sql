-- uses: accepted_edits
SELECT user_id,
       coalesce(arg_max(e.weight, (ts, edit_id)), any_value(p.weight), 70) AS weight,
       coalesce(arg_max(e.height, (ts, edit_id)), any_value(p.height), 170) AS height,
       coalesce(arg_max(e.age, (ts, edit_id)), any_value(p.age), 30) AS age,
       coalesce(arg_max(e.gender, (ts, edit_id)), any_value(p.gender), 'Male') AS gender,
       coalesce(arg_max(e.activity, (ts, edit_id)), any_value(p.activity), 'Moderate') AS activity,
       coalesce(arg_max(e.lang, (ts, edit_id)), any_value(p.lang), 'English') AS lang,
       coalesce(arg_max(e.diet, (ts, edit_id)), any_value(p.diet), 'None') AS diet,
       count(edit_id) AS edits, max(ts) AS updated_at
FROM (SELECT user_id FROM user_profiles UNION SELECT user_id FROM profile_edits)
LEFT JOIN user_profiles p USING (user_id) LEFT JOIN accepted_edits e USING (user_id)
GROUP BY user_id
