-- The current released prices, with the number of distinct versions of each.
SELECT
    county, week_start, price, c.published_at,
    count(DISTINCT (p.published_at, p.avg_price_per_kg)) AS n_versions
FROM conform_releases c JOIN parsed_releases p USING (county, week_start)
WHERE is_usable
GROUP BY ALL
