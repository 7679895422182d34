WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price,
           row_number() OVER w AS rn,
           lag(price, 1) OVER w AS p1, lag(price, 2) OVER w AS p2, lag(price, 3) OVER w AS p3
    FROM prices
    WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
buys AS (
    SELECT seq, symbol, price, CAST(1000 AS BIGINT) AS amount FROM h
    WHERE rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4)
      AND (((p3 + p2) + p1) + price) / 4 > p3
),
-- Shortest round-trip digits and decimal exponent of each price.
parts AS (
    SELECT *, CAST(abs(price) AS VARCHAR) AS s FROM buys
),
digits AS (
    SELECT *,
           CASE WHEN contains(s, 'e') THEN replace(split_part(s, 'e', 1), '.', '')
                ELSE ltrim(replace(s, '.', ''), '0') END AS ds,
           CASE WHEN contains(s, 'e') THEN CAST(split_part(s, 'e', 2) AS INTEGER)
                WHEN abs(price) >= 1 THEN strpos(s, '.') - 2
                ELSE -(length(split_part(s, '.', 2)) - length(ltrim(split_part(s, '.', 2), '0')) + 1) END AS exp10
    FROM parts
),
text AS (
    SELECT seq, symbol, amount,
           CASE WHEN price = 0 THEN '0.0'
                WHEN abs(price) >= 0.001 AND abs(price) < 10000000 THEN CAST(price AS VARCHAR)
                ELSE (CASE WHEN price < 0 THEN '-' ELSE '' END)
                     || left(rtrim(ds, '0'), 1) || '.'
                     || coalesce(nullif(substr(rtrim(ds, '0'), 2), ''), '0')
                     || 'E' || CAST(exp10 AS VARCHAR) END AS price_text
    FROM digits
)
SELECT seq, 'Buyer got a new order: ' || CAST(amount AS VARCHAR) || ' ' || symbol || ' @ $' || price_text AS line
FROM text
