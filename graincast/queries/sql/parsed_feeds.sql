-- Every raw row of both feeds, with its names stripped and its date and price read.
WITH raw AS (
    SELECT 'proxy' AS feed, * FROM proxy_prices
    UNION ALL BY NAME
    SELECT 'target' AS feed, * FROM target_prices
), typed AS (
    SELECT
        feed, commodity_classification, price_date, wholesale, received_at,
        raw.county AS raw_county,
        regexp_replace(raw.county, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS county,
        regexp_replace(raw.market, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS market,
        coalesce(contains(commodity_classification, 'White_Maize'), false) AS is_white,
        CASE WHEN regexp_full_match(price_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND price_date >= '0001' THEN try_cast(price_date AS TIMESTAMP) END AS observed_at,
        CASE WHEN regexp_full_match(wholesale, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(wholesale) AS DOUBLE) END AS number
    FROM raw
)
SELECT
    * EXCLUDE (number),
    date_trunc('week', observed_at)::DATE AS week_start,
    CASE WHEN isfinite(number) THEN number END AS price,
    coalesce(county IN (SELECT county FROM requested_counties), false) AS is_requested
FROM typed
