-- Trades and releases, unchanged, with the columns of both.
SELECT * FROM target_prices
UNION ALL BY NAME
SELECT * FROM weekly_releases
