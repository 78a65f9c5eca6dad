-- Every requested county in every week that a feed spans, with its price if it has one.
WITH weeks AS (
    SELECT
        feed, min(week_start) AS first_week, max(week_start) AS last_week,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS monday
    FROM weekly_prices
    GROUP BY feed
), spine AS (
    SELECT
        feed, first_week, last_week, monday AS week_start,
        unnest((SELECT list(county) FROM requested_counties)) AS county
    FROM weeks
)
SELECT spine.*, price FROM spine LEFT JOIN weekly_prices USING (feed, county, week_start)
