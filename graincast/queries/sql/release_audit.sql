-- What became of each week label's rows.
WITH labels AS (
    SELECT
        coalesce(week_label, '') AS week_label, week_start,
        count(*) AS n_rows,
        count(*) FILTER (NOT is_usable) AS n_unusable,
        count(*) FILTER (
            isfinite(avg_price_per_bag) AND isfinite(avg_price_per_kg) AND bag_size_kg > 0
            AND abs(avg_price_per_kg - avg_price_per_bag / bag_size_kg) > 0.01
        ) AS n_inconsistent
    FROM parsed_releases
    GROUP BY ALL
), winners AS (
    SELECT week_start, count(*) AS n_won, count(r.county) AS n_requested
    FROM conform_releases c LEFT JOIN requested_counties r ON r.county = c.county
    GROUP BY ALL
)
SELECT
    week_label, week_start, n_rows, n_unusable,
    coalesce(n_won, 0) AS n_current,
    n_rows - n_unusable - n_current AS n_superseded,
    n_inconsistent,
    CASE WHEN week_start IS NOT NULL
        THEN (SELECT count(*) FROM requested_counties) - coalesce(n_requested, 0)
    END AS n_absent_counties
FROM labels LEFT JOIN winners USING (week_start)
