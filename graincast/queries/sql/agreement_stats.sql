-- Correlation, bias and mean absolute difference per county, to three decimals.
WITH unrounded AS (
    SELECT
        county, count(*) AS n,
        CASE WHEN count(*) >= 3 AND count(diff) = count(*)
            AND max(target_price) - min(target_price) >= 1e-9
            AND max(proxy_price) - min(proxy_price) >= 1e-9
            THEN corr(target_price, proxy_price) END AS corr,
        avg(diff) AS mean_bias,
        avg(abs_diff) AS mae
    FROM comparison_band
    GROUP BY county
)
SELECT county, n, round_even(round(COLUMNS(['corr', 'mean_bias', 'mae']) * 1000, 6), 0) / 1000
FROM unrounded
