-- The first five white maize rows of each feed.
SELECT
    feed,
    row_number() OVER (
        PARTITION BY feed
        ORDER BY received_at, raw_county, price_date, wholesale, commodity_classification
    )::INTEGER AS row_no,
    received_at, raw_county AS county, price_date, wholesale, commodity_classification
FROM parsed_feeds
WHERE is_white
QUALIFY row_no <= 5
