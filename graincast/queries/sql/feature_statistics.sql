-- The median of each price feature, and its mean and scale after imputing that median.
WITH cells AS (
    FROM (
        SELECT COLUMNS('smooth|_lag|_mean_|_std_')
        FROM build_features
        WHERE smooth_lag1 + smooth_lag2 + smooth_lag3 + target_price IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
), medians AS (
    SELECT feature, median(cell) AS median_value FROM cells GROUP BY feature
), moments AS (
    SELECT
        feature, count(*) AS n_rows, count(*) - count(cell) AS n_missing, median_value,
        avg(coalesce(cell, median_value)) AS mean_value,
        stddev_pop(coalesce(cell, median_value)) AS deviation
    FROM cells JOIN medians USING (feature)
    GROUP BY feature, median_value
)
SELECT * EXCLUDE (deviation), CASE WHEN deviation < 1e-9 THEN 1 ELSE deviation END AS scale_value
FROM moments
