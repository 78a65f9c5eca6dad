-- The centre-smoothed proxy, fully joined with the target.
WITH smoothed AS (
    SELECT
        county, week_start, proxy_price,
        avg(proxy_price) OVER (
            PARTITION BY county ORDER BY week_start ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
        ) AS smooth
    FROM fill_proxy_gaps
), edges AS (
    SELECT
        county, min(week_start) AS first_week,
        arg_min(smooth, week_start) AS first_smooth, arg_max(smooth, week_start) AS last_smooth
    FROM smoothed
    GROUP BY county
)
SELECT
    county, week_start, proxy_price,
    coalesce(smooth, CASE WHEN week_start < first_week THEN first_smooth ELSE last_smooth END)
        AS proxy_smooth,
    price AS target_price
FROM smoothed
FULL JOIN (FROM weekly_prices WHERE feed = 'target') USING (county, week_start)
JOIN edges USING (county)
