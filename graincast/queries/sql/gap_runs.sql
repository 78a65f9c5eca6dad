-- Runs of consecutive weeks without a price.
WITH missing AS (
    SELECT
        *,
        week_start - 7 * row_number() OVER (PARTITION BY feed, county ORDER BY week_start)::INTEGER
            AS run
    FROM calendar_prices
    WHERE price IS NULL
)
SELECT
    feed, county, min(week_start) AS gap_start, max(week_start) AS gap_end,
    count(*)::INTEGER AS n_weeks,
    CASE
        WHEN gap_start = first_week AND gap_end = last_week THEN 'whole'
        WHEN gap_start = first_week THEN 'leading'
        WHEN gap_end = last_week THEN 'trailing'
        ELSE 'inner'
    END AS gap_kind
FROM missing
GROUP BY feed, county, run, first_week, last_week
