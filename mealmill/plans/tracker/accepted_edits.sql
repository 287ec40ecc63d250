SELECT DISTINCT * FROM profile_edits WHERE NOT coalesce(weight < 1 OR height < 1 OR age < 1, false)
