-- The correlation of the target with the proxy of zero to four weeks earlier.
SELECT
    t.county, lag_weeks, count(*) AS n,
    CASE WHEN count(*) >= 3
        AND max(t.price) - min(t.price) >= 1e-9 AND max(p.price) - min(p.price) >= 1e-9
        THEN corr(t.price, p.price) END AS corr
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS lag_weeks FROM weekly_prices) t
JOIN weekly_prices p ON p.county = t.county AND p.week_start = t.week_start - 7 * lag_weeks
WHERE t.feed = 'target' AND p.feed = 'proxy' AND t.price IS NOT NULL AND p.price IS NOT NULL
GROUP BY t.county, lag_weeks
