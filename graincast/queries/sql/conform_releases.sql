-- The latest usable release row per county and week.
SELECT
    county, week_start, 'White_Maize' AS commodity_classification,
    avg_price_per_kg AS price, published_at
FROM parsed_releases
WHERE is_usable
WINDOW versions AS (PARTITION BY county, week_start ORDER BY published_at DESC, price DESC)
QUALIFY row_number() OVER versions = 1
