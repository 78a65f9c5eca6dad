-- Each county's own proxy weeks, with a trailing mean and the target of those weeks.
SELECT
    f.county, f.week_start, proxy_price,
    avg(proxy_price) OVER (PARTITION BY f.county ORDER BY f.week_start ROWS 2 PRECEDING)
        AS proxy_smooth,
    t.price AS target_price
FROM fill_proxy_gaps f
JOIN coverage c
    ON c.feed = 'proxy' AND c.county = f.county AND f.week_start BETWEEN min_date AND max_date
LEFT JOIN weekly_prices t
    ON t.feed = 'target' AND t.county = f.county AND t.week_start = f.week_start
