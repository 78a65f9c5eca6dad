-- The dated white maize rows of the requested counties.
SELECT feed, county, observed_at, week_start, price
FROM parsed_feeds
WHERE is_white AND is_requested AND observed_at IS NOT NULL
