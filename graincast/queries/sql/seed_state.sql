-- Each county's last three smoothed proxy prices, padded with the oldest.
WITH histories AS (
    SELECT
        profile, county, max(week_start) AS last_week,
        list(proxy_smooth ORDER BY week_start DESC) AS newest
    FROM both_panels
    GROUP BY profile, county
)
SELECT
    profile, county, last_week,
    max(last_week) OVER (PARTITION BY profile) AS origin_week,
    newest[1] AS l1, newest[least(2, len(newest))] AS l2, newest[least(3, len(newest))] AS l3
FROM histories
