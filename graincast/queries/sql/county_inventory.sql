-- Every county spelling and how it matches the requested counties.
WITH spellings AS (
    SELECT feed, raw_county, county AS stripped, is_requested, count(*) AS n_rows
    FROM parsed_feeds
    WHERE is_white AND raw_county IS NOT NULL
    GROUP BY ALL
)
SELECT
    feed, raw_county AS county, n_rows,
    CASE
        WHEN raw_county IN (SELECT county FROM requested_counties) THEN 'exact'
        WHEN is_requested THEN 'padded'
        WHEN lower(stripped) IN (SELECT lower(county) FROM requested_counties) THEN 'other_case'
        ELSE 'none'
    END AS match_kind,
    stripped IN (SELECT county FROM county_centroids) AS has_centroid
FROM spellings
