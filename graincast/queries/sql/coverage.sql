-- The first week, last week and number of weeks per feed and county.
SELECT feed, county, min(week_start) AS min_date, max(week_start) AS max_date, count(*) AS n_weeks
FROM weekly_prices
GROUP BY ALL
