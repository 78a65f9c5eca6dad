-- Every release row with its stripped county, its week and whether it can be used.
WITH labelled AS (
    SELECT
        * EXCLUDE (county),
        regexp_replace(county, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS county,
        CASE WHEN regexp_full_match(week_label, '\d{4}-\d\d') AND week_label >= '0001'
            THEN try_strptime(week_label || '-1', '%G-%V-%u')::DATE END AS monday
    FROM weekly_releases
), dated AS (
    SELECT *, CASE WHEN strftime(monday, '%G-%V') = week_label THEN monday END AS week_start
    FROM labelled
)
SELECT
    *,
    coalesce(week_start IS NOT NULL AND county <> '' AND isfinite(avg_price_per_kg), false)
        AS is_usable
FROM dated
