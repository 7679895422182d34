WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price,
           row_number() OVER w AS rn,
           lag(price, 1) OVER w AS p1, lag(price, 2) OVER w AS p2, lag(price, 3) OVER w AS p3,
           lag(seq, 1) OVER w AS s1, lag(seq, 3) OVER w AS s3,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM prices
    WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
c AS (
    SELECT max(seq) AS seq, symbol, count(*) AS rows,
           list_reduce(list(price ORDER BY seq), lambda a, x: a + x) AS sum_price
    FROM h GROUP BY symbol, (rn - 1) // 4
)
SELECT seq, symbol, rows, sum_price, sum_price / rows AS mean_price FROM c
