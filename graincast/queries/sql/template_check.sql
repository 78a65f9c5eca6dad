-- Expected ids against the template's.
WITH expected AS (
    SELECT county || '_Week_' || unnest([48, 49, 50, 51, 52, 1, 2]) AS id, true AS is_expected
    FROM requested_counties
)
SELECT
    id,
    CASE WHEN regexp_matches(id, '_Week_\d\d?$') THEN regexp_replace(id, '_Week_\d\d?$', '') END
        AS county,
    try_cast(regexp_extract(id, '_Week_(\d\d?)$', 1) AS INTEGER) AS week_number,
    CASE
        WHEN row_order IS NULL THEN 'missing'
        WHEN is_expected THEN 'ok'
        ELSE 'unexpected'
    END AS status
FROM expected FULL JOIN forecast_template USING (id)
