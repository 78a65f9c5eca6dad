-- The mean price per feed, requested county and week.
SELECT feed, county, week_start, avg(price) AS price, count(*) AS n_rows, count(price) AS n_priced
FROM clean_price_feeds
GROUP BY ALL
