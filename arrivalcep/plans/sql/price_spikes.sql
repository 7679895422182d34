WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price, lag(price, 1) OVER (PARTITION BY symbol ORDER BY seq) AS prev_price FROM prices
),
-- NaN is tested on the text form: range filters must not let the optimizer assume it away.
checked AS (
    SELECT *, CAST(price AS VARCHAR) ILIKE '%nan%' OR CAST(prev_price AS VARCHAR) ILIKE '%nan%' AS has_nan FROM h
)
SELECT seq, symbol, price, prev_price, price / prev_price AS ratio FROM checked
WHERE NOT has_nan AND price > 0 AND prev_price > 0
  AND (price >= prev_price * 10.0 OR price * 10.0 <= prev_price)
