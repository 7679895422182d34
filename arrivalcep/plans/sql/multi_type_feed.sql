SELECT DISTINCT seq, event_type, symbol, price, amount FROM bus_events
WHERE event_type IN ('Price', 'Buy', 'Sell')
