-- Both feeds' prices in the weeks that they share.
SELECT
    county, week_start, t.price AS target_price, p.price AS proxy_price,
    t.price - p.price AS diff,
    abs(diff) AS abs_diff,
    CASE WHEN diff < 0 THEN t.price WHEN diff >= 0 THEN p.price END AS band_low,
    CASE WHEN diff < 0 THEN p.price WHEN diff >= 0 THEN t.price END AS band_high
FROM weekly_prices t JOIN weekly_prices p USING (county, week_start)
WHERE t.feed = 'target' AND p.feed = 'proxy'
