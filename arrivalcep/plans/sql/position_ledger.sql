WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM (
        SELECT seq, symbol, price FROM ticks
        UNION ALL
        SELECT seq, symbol, price FROM bus_events WHERE event_type = 'Price'
    ) WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price, row_number() OVER w AS rn,
           lag(price, 1) OVER w AS p1, lag(price, 2) OVER w AS p2, lag(price, 3) OVER w AS p3
    FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
orders AS (
    SELECT seq, symbol, 'Buy' AS side, CAST(1000 AS BIGINT) AS amount, 'rule' AS producer FROM h
    WHERE rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4) AND (((p3 + p2) + p1) + price) / 4 > p3
    UNION ALL
    SELECT DISTINCT seq, symbol, event_type, amount, 'caller' FROM bus_events
    WHERE event_type IN ('Buy', 'Sell') AND symbol IS NOT NULL AND amount IS NOT NULL
)
SELECT seq, symbol, side, amount, producer,
       CAST(sum(CASE WHEN side = 'Buy' THEN amount ELSE -amount END) OVER (PARTITION BY symbol ORDER BY seq) AS BIGINT) AS position
FROM orders
