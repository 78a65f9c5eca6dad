-- The mean weekly price per calendar month, against the series' overall mean.
WITH priced AS (
    SELECT *, avg(price) OVER (PARTITION BY feed, county) AS overall
    FROM weekly_prices
    WHERE price IS NOT NULL
)
SELECT
    feed, county, month(week_start)::INTEGER AS month_of_year,
    count(*) AS n_weeks,
    avg(price) AS mean_price,
    avg(price) / nullif(any_value(overall), 0) AS seasonal_index
FROM priced
GROUP BY ALL
