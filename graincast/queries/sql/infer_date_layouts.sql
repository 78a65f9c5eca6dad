WITH day_layouts (place, layout, shape, written, swapped) AS (VALUES
    (1, 'yyyy-M-d', '\d{4}-\d\d?-\d\d?', '%Y-%m-%d', false),
    (2, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?', '%Y-%m-%d', false),
    (3, 'yyyy.M.d', '\d{4}\.\d\d?\.\d\d?', '%Y-%m-%d', false),
    (4, 'yyyyMMdd', '\d{8}', '%Y%m%d', false),
    (5, 'd MMM yyyy', '\d\d? [A-Za-z]{3} \d{4}', '%d-%b-%Y', false),
    (6, 'd MMMM yyyy', '\d\d? [A-Za-z]+ \d{4}', '%d-%B-%Y', false),
    (7, 'd-MMM-yyyy', '\d\d?-[A-Za-z]{3}-\d{4}', '%d-%b-%Y', false),
    (8, 'MMM d, yyyy', '[A-Za-z]{3} \d\d?, \d{4}', '%b-%d-%Y', false),
    (9, 'MMMM d, yyyy', '[A-Za-z]+ \d\d?, \d{4}', '%B-%d-%Y', false),
    (10, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}', '%d-%m-%Y', true),
    (11, 'd-M-yyyy', '\d\d?-\d\d?-\d{4}', '%d-%m-%Y', true),
    (12, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}', '%d-%m-%Y', true)
), time_layouts (layout, shape) AS (VALUES
    ('', ''),
    (' H:mm', ' \d\d?:\d\d'),
    (' H:mm:ss', ' \d\d?:\d\d:\d\d'),
    (' H:mm:ss.SSSSSS', ' \d\d?:\d\d:\d\d\.\d{1,6}'),
    (' h:mm a', ' \d\d?:\d\d (?i:[ap]m)'),
    (' h:mm:ss a', ' \d\d?:\d\d:\d\d (?i:[ap]m)'),
    ('''T''HH:mm', 'T\d\d:\d\d'),
    ('''T''HH:mm:ss', 'T\d\d:\d\d:\d\d'),
    ('''T''HH:mm:ss.SSSSSS', 'T\d\d:\d\d:\d\d\.\d{1,6}')
), texts AS (
    SELECT
        feed, count(*) AS n,
        regexp_replace(price_date, '(?s)[ T]\d\d?:.*', '') AS day_text,
        regexp_extract(price_date, '(?s)[ T]\d\d?:.*') AS time_text
    FROM (
        SELECT 'proxy' AS feed, price_date FROM proxy_prices
        UNION ALL SELECT 'target', price_date FROM target_prices
    )
    WHERE price_date != ''
    GROUP BY ALL
), readings AS (
    SELECT
        day_text, layout, regexp_replace(day_text, '[/., ]+', '-', 'g') AS dashed,
        CASE written
            WHEN '%Y-%m-%d' THEN try_strptime(dashed, '%Y-%m-%d')
            WHEN '%Y%m%d' THEN try_strptime(dashed, '%Y%m%d')
            WHEN '%d-%b-%Y' THEN try_strptime(dashed, '%d-%b-%Y')
            WHEN '%d-%B-%Y' THEN try_strptime(dashed, '%d-%B-%Y')
            WHEN '%b-%d-%Y' THEN try_strptime(dashed, '%b-%d-%Y')
            WHEN '%B-%d-%Y' THEN try_strptime(dashed, '%B-%d-%Y')
            WHEN '%d-%m-%Y' THEN try_strptime(dashed, '%d-%m-%Y')
        END AS as_written,
        if(swapped, try_strptime(dashed, '%m-%d-%Y'), as_written) AS as_swapped
    FROM (SELECT DISTINCT day_text FROM texts) JOIN day_layouts ON regexp_full_match(day_text, shape)
    WHERE year(coalesce(as_written, as_swapped)) > 0
    QUALIFY place = min(place) OVER (PARTITION BY day_text)
), counted AS (
    SELECT
        feed, readings.layout || time_layouts.layout AS layout, sum(n)::BIGINT AS n_rows,
        sum(if(as_written IS NOT NULL AND as_swapped IS NULL, n, 0))::BIGINT AS n_day_first,
        sum(if(as_swapped IS NOT NULL AND as_written IS NULL, n, 0))::BIGINT AS n_month_first,
        sum(if(as_written != as_swapped, n, 0))::BIGINT AS n_ambiguous,
        min(texts.day_text) AS example
    FROM texts
    LEFT JOIN time_layouts ON regexp_full_match(time_text, shape)
    LEFT JOIN readings ON readings.day_text = texts.day_text AND time_layouts.layout IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN sum(n_day_first) OVER feeds > 20 * sum(n_month_first) OVER feeds THEN 'day_first'
        WHEN sum(n_month_first) OVER feeds > 20 * sum(n_day_first) OVER feeds THEN 'month_first'
        WHEN sum(n_day_first + n_month_first) OVER feeds > 0 THEN 'mixed'
    END AS day_order
FROM counted
WINDOW feeds AS (PARTITION BY feed)
