-- uses: daily_totals, energy_needs
WITH good AS (
    SELECT user_id, day FROM daily_totals JOIN energy_needs USING (user_id) WHERE rounded_total < tdee
), firsts AS (
    FROM good g WHERE NOT EXISTS (FROM good o WHERE o.user_id = g.user_id AND o.day = g.day - 1)
), lasts AS (
    FROM good g WHERE NOT EXISTS (FROM good o WHERE o.user_id = g.user_id AND o.day = g.day + 1)
), streaks AS (
    SELECT f.user_id, f.day AS first_day, min(l.day) AS last_day, min(l.day) - f.day + 1 AS days
    FROM firsts f JOIN lasts l ON l.user_id = f.user_id AND l.day >= f.day
    GROUP BY f.user_id, f.day
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, first_day) = 1 AS is_longest FROM streaks
