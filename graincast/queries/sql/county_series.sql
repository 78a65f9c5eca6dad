-- One county's weekly price history.
SELECT
    feed, week_start, count(*) AS n_rows,
    avg(price) AS price, min(price) AS min_price, max(price) AS max_price
FROM parsed_feeds
WHERE is_white AND county = 'Svezokomayn' AND week_start IS NOT NULL
GROUP BY ALL
