-- The weekly means, which the stream arrives at in any order.
SELECT * FROM weekly_prices
