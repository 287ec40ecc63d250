WITH items AS (
    SELECT DISTINCT analysis_id, trim(lower(raw), :white_space) AS item
    FROM (SELECT analysis_id, unnest(ingredients) AS raw FROM meal_history)
    WHERE item <> ''
), baskets AS (
    SELECT count(DISTINCT analysis_id) AS n FROM items
), common AS (
    SELECT analysis_id, item, count(*) OVER (PARTITION BY item) / n AS share FROM items, baskets
    QUALIFY count(*) OVER (PARTITION BY item) * 200 >= n
), sets AS (
    WITH RECURSIVE grown AS (
        SELECT analysis_id, [item] AS ingredients, share AS by_chance FROM common
        UNION ALL
        SELECT analysis_id, list_append(ingredients, item), by_chance * share
        FROM grown JOIN common USING (analysis_id)
        WHERE item > ingredients[-1] AND len(ingredients) < 4
    )
    SELECT ingredients, count(*) AS meals, any_value(by_chance) AS by_chance FROM grown GROUP BY ingredients
)
SELECT ingredients, len(ingredients)::INTEGER AS set_size, meals, meals / n AS support, meals / n / by_chance AS lift
FROM sets, baskets
WHERE len(ingredients) >= 2 AND meals * 200 >= n AND meals >= 5
