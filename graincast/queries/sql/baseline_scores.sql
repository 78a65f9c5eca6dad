-- The scores of five simple predictors on the same rows.
WITH predictions AS (
    FROM (FROM build_features WHERE target_price + target_lag1 + proxy_smooth IS NOT NULL)
    UNPIVOT (
        prediction FOR predictor
        IN (target_lag1, target_mean_4, target_mean_8, target_mean_12, proxy_smooth)
    )
)
SELECT
    predictor, count(*) AS n,
    avg(abs(target_price - prediction)) AS mae,
    sqrt(avg((target_price - prediction) ^ 2)) AS rmse,
    (mae + rmse) / 2 AS score
FROM predictions
GROUP BY predictor
