SELECT 'Feed' AS topic, seq, symbol, price FROM (
    SELECT DISTINCT seq, symbol, price FROM (
        SELECT seq, symbol, price FROM ticks
        UNION ALL
        SELECT seq, symbol, price FROM bus_events WHERE event_type = 'Price'
    )
)
