-- The template filled with each county's last price up to release week 46.
WITH latest AS (
    SELECT county, arg_max(price, week_start) AS price
    FROM release_upsert
    WHERE price IS NOT NULL AND week_start <= DATE '2025-11-10'
    GROUP BY ALL
), predicted AS (
    SELECT county || unnest(['_Week_48', '_Week_49']) AS id, price FROM latest
)
SELECT id, coalesce(price, 0) AS target_rmse, coalesce(price, 0) AS target_mae
FROM forecast_template LEFT JOIN predicted USING (id)
