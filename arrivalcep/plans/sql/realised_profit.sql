WITH orders AS (
    SELECT DISTINCT seq, sender, symbol, event_type, price, amount FROM bus_events
    WHERE event_type IN ('Buy', 'Sell') AND sender IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND amount > 0
),
shares AS (
    SELECT *, sum(amount) OVER (PARTITION BY sender, symbol, event_type ORDER BY seq) AS last FROM orders
),
met AS (
    SELECT b.seq AS buy_seq, s.seq AS sell_seq, b.sender, b.symbol, s.price - b.price AS gain,
           least(b.last, s.last) - greatest(b.last - b.amount, s.last - s.amount) AS amount
    FROM shares b JOIN shares s ON b.sender = s.sender AND b.symbol = s.symbol AND b.event_type = 'Buy' AND s.event_type = 'Sell'
)
SELECT buy_seq, sell_seq, sender, symbol, CAST(amount AS BIGINT) AS amount, CAST(amount AS DOUBLE) * gain AS profit FROM met WHERE amount > 0
