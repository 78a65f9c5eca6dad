-- The proxy on the shared calendar, filled forward and then backward.
WITH priced AS (
    SELECT county, week_start, price FROM weekly_prices WHERE feed = 'proxy' AND price IS NOT NULL
)
SELECT
    c.county, c.week_start,
    coalesce(earlier.price, later.price) AS proxy_price,
    coalesce(earlier.week_start, later.week_start) AS source_week,
    CASE
        WHEN c.price IS NOT NULL THEN 'observed'
        WHEN earlier.price IS NOT NULL THEN 'forward'
        WHEN later.price IS NOT NULL THEN 'backward'
        ELSE 'none'
    END AS fill_kind
FROM calendar_prices c
ASOF LEFT JOIN priced earlier ON c.county = earlier.county AND c.week_start >= earlier.week_start
ASOF LEFT JOIN priced later ON c.county = later.county AND c.week_start <= later.week_start
WHERE c.feed = 'proxy'
