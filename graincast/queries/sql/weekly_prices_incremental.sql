-- Weekly means with the number of arrival years behind each and the latest arrival.
SELECT
    feed, county, week_start, avg(price) AS price, count(*) AS n_rows, count(price) AS n_priced,
    count(DISTINCT year(received_at))::INTEGER AS n_batches,
    max(received_at) AS last_received_at
FROM parsed_feeds
WHERE is_white AND is_requested AND week_start IS NOT NULL
GROUP BY ALL
