-- The closed weeks, from the priced trades that were received in time.
SELECT
    strftime(week_start, '%G-%V') AS week_label, county,
    90 * avg(price) AS avg_price_per_bag,
    90 AS bag_size_kg,
    avg(price) AS avg_price_per_kg,
    count(*) AS n_trades
FROM parsed_feeds
WHERE feed = 'target' AND is_white AND is_requested AND price IS NOT NULL
    AND received_at < week_start + 8
    AND week_start + 8 <= (SELECT max(received_at) FROM target_prices)
GROUP BY week_start, county
