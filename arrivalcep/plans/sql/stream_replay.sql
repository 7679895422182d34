-- Valid ticks in ascending seq, cut into micro-batches of 100000 rows.
WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY seq) - 1) // 100000 AS batch, seq, symbol, price FROM prices
