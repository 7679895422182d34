WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
numbers AS (
    SELECT *, CASE WHEN CAST(price AS VARCHAR) NOT ILIKE '%nan%' THEN price END AS number FROM prices
),
h AS (
    SELECT seq, symbol, price, number, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn,
           min(number) OVER w AS low, max(number) OVER w AS high
    FROM numbers
    WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING)
)
SELECT seq, symbol, price, low, high, CASE WHEN number > high THEN 'up' ELSE 'down' END AS side FROM h
WHERE rn > 1000 AND (number > high OR number < low)
