-- Each feed's shape and what survives cleaning.
WITH shapes AS (
    SELECT 'proxy' AS feed, count(*)::INTEGER AS n_columns FROM (DESCRIBE proxy_prices)
    UNION ALL
    SELECT 'target', count(*)::INTEGER FROM (DESCRIBE target_prices)
), kept AS (
    SELECT feed, county, week_start, count(*) AS n FROM clean_price_feeds GROUP BY ALL
)
SELECT
    s.feed, n_columns,
    (SELECT count(*) FROM parsed_feeds p WHERE p.feed = s.feed) AS n_rows,
    (SELECT count(*) FROM parsed_feeds p WHERE p.feed = s.feed AND is_white) AS n_white,
    coalesce(sum(n), 0)::BIGINT AS n_kept,
    count(n) AS n_county_weeks,
    count(DISTINCT county) AS n_counties,
    min(week_start) AS first_week,
    max(week_start) AS last_week
FROM shapes s LEFT JOIN kept ON kept.feed = s.feed
GROUP BY s.feed, n_columns
