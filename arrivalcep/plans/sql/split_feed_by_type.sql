SELECT event_type, count(DISTINCT seq) AS rows FROM bus_events
WHERE event_type IN ('Price', 'Buy', 'Sell') GROUP BY event_type
