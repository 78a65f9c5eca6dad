-- The panel rows with a target price and three lags of the smoothed proxy.
SELECT
    profile, county, week_start, proxy_smooth,
    lag(proxy_smooth, 1) OVER series AS smooth_lag1,
    lag(proxy_smooth, 2) OVER series AS smooth_lag2,
    lag(proxy_smooth, 3) OVER series AS smooth_lag3,
    target_price
FROM both_panels
WINDOW series AS (PARTITION BY profile, county ORDER BY week_start)
QUALIFY smooth_lag1 + smooth_lag2 + smooth_lag3 + target_price IS NOT NULL
