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
)
SELECT 'buyer' AS listener, 'Buy' AS topic, seq, symbol, price, CAST(1000 AS BIGINT) AS amount FROM h WHERE rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4) AND (((p3 + p2) + p1) + price) / 4 > p3
UNION ALL
SELECT 'debugger', 'Delayed', seq, symbol, p3, CAST(NULL AS BIGINT) FROM h WHERE rn >= 4
