WITH orders AS (
    SELECT DISTINCT seq, symbol, price, amount FROM bus_events
    WHERE event_type = 'Buy' AND symbol IS NOT NULL AND price IS NOT NULL
),
market AS (
    SELECT DISTINCT seq, symbol, price FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL
)
SELECT o.seq, o.symbol, o.price, o.amount, m.seq AS market_seq, m.price AS market_price
FROM orders o ASOF JOIN market m ON o.symbol = m.symbol AND o.seq > m.seq
