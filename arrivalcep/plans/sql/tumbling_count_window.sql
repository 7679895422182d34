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
b AS (
    SELECT *, (rn - 1) // 4 AS batch FROM h
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, batch) AS size,
           max(seq) OVER (PARTITION BY symbol, batch) AS release_seq
    FROM b
)
SELECT seq, symbol, price, batch, release_seq FROM c WHERE size = 4
