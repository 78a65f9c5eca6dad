-- Twenty-six steps of a fixed linear model over every priced market series.
WITH RECURSIVE histories AS (
    SELECT
        county, market, max(week_start) AS week_start,
        list(smooth_trailing ORDER BY week_start DESC) AS newest
    FROM build_market_panel
    WHERE proxy_price IS NOT NULL
    GROUP BY county, market
), steps AS (
    SELECT
        county, market, 0 AS step_no, week_start,
        newest[1] AS l1, newest[least(2, len(newest))] AS l2, newest[least(3, len(newest))] AS l3
    FROM histories
    UNION ALL
    SELECT
        county, market, step_no + 1, week_start + 7,
        1 + 0.25 * l1 + 0.25 * l1 + 0.25 * l2 + 0.125 * l3, l1, l2
    FROM steps
    WHERE step_no < 26
)
SELECT county, market, step_no, week_start, l1 AS prediction FROM steps WHERE step_no > 0
