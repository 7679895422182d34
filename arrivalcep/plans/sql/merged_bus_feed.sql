SELECT DISTINCT seq, 'Price' AS event_type, symbol, price, CAST(NULL AS BIGINT) AS amount, 'ticks' AS source FROM ticks
UNION ALL
SELECT DISTINCT seq, event_type, symbol, price, amount, 'bus_events' FROM bus_events
WHERE event_type IN ('Price', 'Buy', 'Sell')
