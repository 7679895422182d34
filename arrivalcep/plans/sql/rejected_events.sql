SELECT DISTINCT seq, event_type FROM bus_events
WHERE event_type IS NULL OR event_type NOT IN ('Price', 'Buy', 'Sell')
