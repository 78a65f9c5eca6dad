-- Weeks with data, by county and feed.
SELECT
    county,
    coalesce(max(n_weeks) FILTER (feed = 'proxy'), 0) AS proxy_weeks,
    coalesce(max(n_weeks) FILTER (feed = 'target'), 0) AS target_weeks
FROM coverage
GROUP BY ALL
