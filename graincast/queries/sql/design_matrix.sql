-- Every panel row's standardised inputs and the place of its county.
WITH cells AS (
    FROM (SELECT county, week_start, COLUMNS('proxy_smooth|smooth_lag[123]') FROM build_features)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('smooth')))
), standardised AS (
    SELECT *, (coalesce(cell, median_value) - mean_value) / scale_value AS z
    FROM cells JOIN feature_statistics USING (feature)
), places AS (
    SELECT county, row_number() OVER (ORDER BY county)::INTEGER - 1 AS county_index
    FROM training_rows
    WHERE profile = 'script'
    GROUP BY county
)
SELECT
    county, week_start,
    max(z) FILTER (feature = 'proxy_smooth') AS z0,
    max(z) FILTER (feature = 'smooth_lag1') AS z1,
    max(z) FILTER (feature = 'smooth_lag2') AS z2,
    max(z) FILTER (feature = 'smooth_lag3') AS z3,
    county_index,
    (SELECT count(*)::INTEGER FROM places) AS n_indicators
FROM standardised LEFT JOIN places USING (county)
GROUP BY county, week_start, county_index
