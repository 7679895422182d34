WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
s AS (
    SELECT symbol, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
           count(*) FILTER (WHERE isnan(price)) AS nan_prices
    FROM prices GROUP BY symbol
)
SELECT symbol, events, first_seq, last_seq, nan_prices, events // 4 AS windows FROM s
