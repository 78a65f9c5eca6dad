-- Weeks with data and agreement per county, with county names taken as written.
WITH weeks AS (
    SELECT
        raw_county AS county, week_start,
        bool_or(feed = 'proxy') AS in_proxy,
        bool_or(feed = 'target') AS in_target,
        avg(price) FILTER (feed = 'proxy') AS p,
        avg(price) FILTER (feed = 'target') AS t
    FROM parsed_feeds
    WHERE is_white AND week_start IS NOT NULL AND raw_county IN (FROM requested_counties)
    GROUP BY raw_county, week_start
), spans AS (
    SELECT
        county,
        count(*) FILTER (in_proxy) AS proxy_weeks,
        min(week_start) FILTER (in_proxy) AS proxy_first,
        max(week_start) FILTER (in_proxy) AS proxy_last,
        count(*) FILTER (in_target) AS target_weeks,
        min(week_start) FILTER (in_target) AS target_first,
        max(week_start) FILTER (in_target) AS target_last,
        count(*) FILTER (in_proxy AND in_target) AS n
    FROM weeks
    GROUP BY county
), shared AS (
    SELECT
        county,
        CASE WHEN count(*) >= 3 AND count(t - p) = count(*)
            AND max(t) - min(t) >= 1e-9 AND max(p) - min(p) >= 1e-9 THEN corr(t, p) END AS corr,
        avg(t - p) AS mean_bias,
        avg(abs(t - p)) AS mae
    FROM weeks
    WHERE in_proxy AND in_target
    GROUP BY county
)
SELECT spans.*, round_even(round(COLUMNS(['corr', 'mean_bias', 'mae']) * 1000, 6), 0) / 1000
FROM spans LEFT JOIN shared USING (county)
