-- Every market's own weeks, filled, with both smoothers.
WITH observed AS (
    SELECT county, market, week_start, avg(price) AS observed_price
    FROM parsed_feeds
    WHERE feed = 'proxy' AND is_white AND week_start IS NOT NULL AND county <> '' AND market <> ''
    GROUP BY ALL
), spine AS (
    SELECT
        county, market,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM observed
    GROUP BY county, market
), filled AS (
    SELECT
        *,
        coalesce(
            observed_price,
            lag(observed_price IGNORE NULLS) OVER series,
            lead(observed_price IGNORE NULLS) OVER series
        ) AS proxy_price
    FROM spine LEFT JOIN observed USING (county, market, week_start)
    WINDOW series AS (PARTITION BY county, market ORDER BY week_start)
)
SELECT
    *,
    avg(proxy_price) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth_centred,
    avg(proxy_price) OVER (series ROWS 2 PRECEDING) AS smooth_trailing
FROM filled
WINDOW series AS (PARTITION BY county, market ORDER BY week_start)
