-- Each county's least-squares line, else the line of all counties.
WITH lines AS (
    SELECT
        county, count(*) AS n,
        count(*) >= 3 AND max(proxy_price) - min(proxy_price) >= 1e-9 AS has_line,
        regr_intercept(target_price, proxy_price) AS a,
        regr_slope(target_price, proxy_price) AS b
    FROM comparison_band
    WHERE diff IS NOT NULL
    GROUP BY ROLLUP (county)
), pooled AS (
    SELECT a, b FROM lines WHERE county IS NULL AND has_line
)
SELECT
    county, coalesce(n, 0) AS n,
    CASE WHEN has_line THEN 'own' WHEN EXISTS (FROM pooled) THEN 'pooled' ELSE 'none' END
        AS fit_kind,
    CASE WHEN has_line THEN a ELSE (SELECT a FROM pooled) END AS intercept,
    CASE WHEN has_line THEN b ELSE (SELECT b FROM pooled) END AS slope
FROM requested_counties LEFT JOIN lines USING (county)
