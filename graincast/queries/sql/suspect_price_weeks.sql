-- The weeks with a price over three times, or under a third of, the median of nine priced weeks.
WITH weeks AS (
    SELECT
        feed, county, week_start, avg(price) AS price, count(*) AS n_priced,
        min(price) AS min_price, max(price) AS max_price
    FROM clean_price_feeds
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    median(price) OVER (
        PARTITION BY feed, county ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
    ) AS usual_price
FROM weeks
QUALIFY max_price > 3 * usual_price OR min_price < usual_price / 3
