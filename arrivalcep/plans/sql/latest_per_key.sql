WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
latest AS (SELECT symbol, max(seq) AS seq, arg_max(price, seq) AS price FROM prices GROUP BY symbol)
SELECT symbol, seq, price FROM latest
