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
f AS (
    SELECT symbol,
           (rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4) AND (((p3 + p2) + p1) + price) / 4 > p3) AS j,
           (rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4) AND (((p3 + p2) + p1) + price) / 4 > p3) AS c,
           (rn >= 4 AND NOT isnan(((p3 + p2) + p1) + price) AND NOT isnan(p3)
                AND ((p3 + p2) + p1) + price > 4 * p3) AS p
    FROM h
)
SELECT symbol,
       count(*) FILTER (WHERE j) AS join_buys,
       count(*) FILTER (WHERE c) AS chunked_buys,
       count(*) FILTER (WHERE p) AS pattern_buys,
       count(*) FILTER (WHERE j AND p) AS shared
FROM f GROUP BY symbol
