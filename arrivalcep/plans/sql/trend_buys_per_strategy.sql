WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn FROM prices
),
valid AS (
    SELECT strategy_id, window_size, order_size, symbol AS only_symbol FROM strategies
    WHERE window_size >= 2 AND order_size IS NOT NULL AND order_size > 0
),
w AS (
    SELECT v.strategy_id, v.window_size, v.order_size, h.symbol, (h.rn - 1) // v.window_size AS chunk,
           max(h.seq) AS seq, count(*) AS rows, list(h.price ORDER BY h.seq) AS xs
    FROM h JOIN valid v ON v.only_symbol IS NULL OR v.only_symbol = h.symbol
    GROUP BY v.strategy_id, v.window_size, v.order_size, h.symbol, (h.rn - 1) // v.window_size
)
SELECT strategy_id, seq, symbol, xs[window_size] AS price, CAST(order_size AS BIGINT) AS amount FROM w
WHERE rows = window_size AND NOT isnan(xs[1])
  AND NOT isnan(list_reduce(xs, lambda a, x: a + x) / window_size)
  AND list_reduce(xs, lambda a, x: a + x) / window_size > xs[1]
