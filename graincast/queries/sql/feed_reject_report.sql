-- Raw rows counted by the first reason that drops them.
SELECT
    feed,
    CASE
        WHEN commodity_classification IS NULL THEN 'no_commodity'
        WHEN NOT is_white THEN 'other_commodity'
        WHEN county IS NULL THEN 'no_county'
        WHEN NOT is_requested THEN 'unrequested_county'
        WHEN coalesce(price_date, '') = '' THEN 'no_date'
        WHEN observed_at IS NULL THEN 'bad_date'
        WHEN price IS NULL THEN 'no_price'
        ELSE 'ok'
    END AS outcome,
    count(*) AS n_rows
FROM parsed_feeds
GROUP BY ALL
