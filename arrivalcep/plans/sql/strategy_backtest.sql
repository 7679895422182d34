WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL
),
latest AS (
    SELECT symbol, arg_max(price, seq) AS latest FROM prices WHERE NOT isnan(price) GROUP BY symbol
),
h AS (
    SELECT seq, symbol, price, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn FROM prices
),
valid AS (
    SELECT strategy_id, name, window_size, order_size, symbol AS only_symbol FROM strategies
    WHERE window_size >= 2 AND order_size IS NOT NULL AND order_size > 0
),
w AS (
    SELECT v.strategy_id, v.window_size, v.order_size, h.symbol, count(*) AS rows, list(h.price ORDER BY h.seq) AS xs
    FROM h JOIN valid v ON v.only_symbol IS NULL OR v.only_symbol = h.symbol
    GROUP BY v.strategy_id, v.window_size, v.order_size, h.symbol, (h.rn - 1) // v.window_size
),
buys AS (
    SELECT strategy_id, order_size, symbol, xs[window_size] AS price FROM w
    WHERE rows = window_size AND NOT isnan(xs[1]) AND NOT isnan(list_reduce(xs, lambda a, x: a + x) / window_size)
      AND list_reduce(xs, lambda a, x: a + x) / window_size > xs[1]
)
SELECT v.strategy_id, v.name, count(b.price) AS buys, CAST(coalesce(sum(b.order_size), 0) AS BIGINT) AS shares,
       coalesce(sum(b.order_size * b.price), 0.0) AS cost, coalesce(sum(b.order_size * l.latest), 0.0) AS market_value
FROM valid v LEFT JOIN buys b ON b.strategy_id = v.strategy_id LEFT JOIN latest l ON l.symbol = b.symbol
GROUP BY v.strategy_id, v.name
