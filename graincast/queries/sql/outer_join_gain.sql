-- The priced target weeks of each panel, and where the main panel's extra ones lie.
WITH baseline AS (
    SELECT
        county, min(week_start) AS first_week, max(week_start) AS last_week,
        count(target_price) AS n_priced,
        max(week_start) FILTER (target_price IS NOT NULL) AS last_priced
    FROM build_panel_starter
    GROUP BY county
)
SELECT
    county,
    count(target_price) AS script_weeks,
    coalesce(n_priced, 0) AS starter_weeks,
    CASE WHEN n_priced >= 0 THEN count(target_price) FILTER (week_start < first_week) END
        AS gained_before,
    CASE WHEN n_priced >= 0 THEN count(target_price) FILTER (week_start > last_week) END
        AS gained_after,
    max(week_start) FILTER (target_price IS NOT NULL) AS script_last,
    last_priced AS starter_last
FROM build_panel LEFT JOIN baseline USING (county)
GROUP BY county, n_priced, last_priced
