WITH prices AS (
    SELECT DISTINCT seq, symbol, price, seq > (SELECT (min(seq) + max(seq)) // 2 FROM ticks) AS late FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
h AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, late ORDER BY seq) AS rn FROM prices
),
sizes AS (SELECT CAST(2 ** k AS INTEGER) AS n FROM range(1, 11) t(k)),
w AS (
    SELECT symbol, late, n, list(price ORDER BY seq) AS xs FROM h, sizes GROUP BY symbol, late, n, (rn - 1) // n HAVING count(*) = n
),
bought AS (
    SELECT symbol, late, n, count(*) AS buys, sum(xs[n]) * 1000 AS cost FROM w
    WHERE list_reduce(xs, lambda a, x: a + x) / n > xs[1] GROUP BY symbol, late, n
),
last AS (SELECT symbol, late, arg_max(price, seq) AS last FROM prices GROUP BY symbol, late),
figures AS (
    SELECT l.symbol, l.late, s.n, coalesce(buys, 0) AS buys, coalesce(cost, 0.0) AS cost, coalesce(buys, 0) * 1000 * last AS value
    FROM last l CROSS JOIN sizes s LEFT JOIN bought b ON b.symbol = l.symbol AND b.late = l.late AND b.n = s.n
),
best AS (SELECT symbol, max(value - cost) AS best FROM figures WHERE NOT late GROUP BY symbol),
chosen AS (
    SELECT f.symbol, min(n) AS n FROM figures f JOIN best b ON b.symbol = f.symbol
    WHERE NOT late AND value - cost >= best - 0.05 GROUP BY f.symbol
)
SELECT f.symbol, f.n AS window_size, f.buys, f.cost, f.value FROM figures f JOIN chosen c ON c.symbol = f.symbol AND c.n = f.n WHERE late
