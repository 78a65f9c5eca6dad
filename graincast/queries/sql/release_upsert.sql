-- The weekly target series with released prices merged in.
SELECT
    county, week_start,
    coalesce(released.price, traded.price) AS price,
    CASE WHEN released.price IS NOT NULL THEN traded.price END AS previous_price,
    CASE
        WHEN released.price IS NULL THEN 'kept'
        WHEN traded.n_rows IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM (FROM weekly_prices WHERE feed = 'target') traded
FULL JOIN (FROM conform_releases SEMI JOIN requested_counties USING (county)) released
    USING (county, week_start)
