SELECT DISTINCT seq, event_type, coalesce(event_type IN ('Price', 'Buy', 'Sell'), false) AS accepted
FROM bus_events
