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
outputs AS (
    SELECT 'Feed' AS topic, seq, symbol, price FROM h
    UNION ALL
    SELECT 'Delayed', seq, symbol, p3 FROM h WHERE rn >= 4
    UNION ALL
    SELECT 'Averages', seq, symbol, (((p3 + p2) + p1) + price) / 4 FROM h WHERE rn % 4 = 0
),
-- DuckDB writes the shortest digits too; only NaN looks different at these magnitudes.
written AS (
    SELECT *, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END AS text FROM outputs
)
SELECT topic, seq,
       'Got a ' || topic || ': ' || CASE WHEN topic = 'Feed' THEN 'Price(' || symbol || ',' || text || ')'
                                         ELSE '{symbol=' || symbol || ', price=' || text || '}' END AS line
FROM written WHERE topic IN (SELECT topic FROM subscriptions WHERE subscriber = 'debugger')
