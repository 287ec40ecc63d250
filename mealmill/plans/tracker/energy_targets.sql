-- uses: energy_needs
SELECT user_id, trunc(n.bmr)::BIGINT AS bmr, trunc(n.tdee)::BIGINT AS tdee,
       trunc(n.tdee - 500)::BIGINT AS lose_target, trunc(n.tdee + 500)::BIGINT AS gain_target
FROM energy_needs n SEMI JOIN user_profiles USING (user_id)
