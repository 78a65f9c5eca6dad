-- The weeks of both feeds, with the time at which each first had both sides.
WITH arrivals AS (
    SELECT feed, county, week_start, min(received_at) AS first_received_at
    FROM parsed_feeds
    WHERE is_white
    GROUP BY ALL
)
SELECT county, week_start, target_price, proxy_price, max(first_received_at) AS matched_at
FROM comparison_band JOIN arrivals USING (county, week_start)
GROUP BY ALL
