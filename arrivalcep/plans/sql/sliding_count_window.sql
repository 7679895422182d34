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
s AS (
    SELECT seq, symbol, least(rn, 3) AS rows,
           CASE WHEN rn >= 3 THEN p2 WHEN rn = 2 THEN p1 ELSE price END AS first_price,
           CASE WHEN rn >= 3 THEN (p2 + p1) + price WHEN rn = 2 THEN p1 + price ELSE price END AS sum_price
    FROM h
)
SELECT seq, symbol, rows, first_price, sum_price, sum_price / rows AS mean_price FROM s
