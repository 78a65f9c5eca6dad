-- The main panel with lags, rolling statistics and calendar parts.
SELECT
    *,
    lag(proxy_smooth, 1) OVER series AS smooth_lag1,
    lag(proxy_smooth, 2) OVER series AS smooth_lag2,
    lag(proxy_smooth, 3) OVER series AS smooth_lag3,
    lag(proxy_smooth, 4) OVER series AS smooth_lag4,
    lag(target_price, 1) OVER series AS target_lag1,
    lag(target_price, 2) OVER series AS target_lag2,
    lag(target_price, 3) OVER series AS target_lag3,
    lag(target_price, 4) OVER series AS target_lag4,
    avg(target_price) OVER past_4 AS target_mean_4,
    stddev_samp(target_price) OVER past_4 AS target_std_4,
    avg(target_price) OVER past_8 AS target_mean_8,
    stddev_samp(target_price) OVER past_8 AS target_std_8,
    avg(target_price) OVER past_12 AS target_mean_12,
    stddev_samp(target_price) OVER past_12 AS target_std_12,
    weekofyear(week_start)::INTEGER AS week_of_year,
    month(week_start)::INTEGER AS month_of_year
FROM build_panel
WINDOW
    series AS (PARTITION BY county ORDER BY week_start),
    past_4 AS (PARTITION BY county ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
    past_8 AS (PARTITION BY county ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
    past_12 AS (PARTITION BY county ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
