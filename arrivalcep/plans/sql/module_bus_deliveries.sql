WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM (
        SELECT seq, symbol, price FROM ticks
        UNION ALL
        SELECT seq, symbol, price FROM bus_events WHERE event_type = 'Price'
    ) WHERE symbol IS NOT NULL AND price IS NOT NULL
),
h AS (
    SELECT seq, symbol, price,
           row_number() OVER w AS rn,
           lag(price, 1) OVER w AS p1, lag(price, 2) OVER w AS p2, lag(price, 3) OVER w AS p3,
           lag(seq, 1) OVER w AS s1, lag(seq, 3) OVER w AS s3,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM prices
    WINDOW w AS (PARTITION BY symbol ORDER BY seq)
),
outputs AS (
    SELECT 'Delayed' AS topic, seq, symbol, p3 AS price, CAST(NULL AS BIGINT) AS amount FROM h WHERE rn >= 4
    UNION ALL
    SELECT 'Averages', seq, symbol, (((p3 + p2) + p1) + price) / 4, CAST(NULL AS BIGINT) FROM h WHERE rn % 4 = 0
    UNION ALL
    SELECT 'Buy', seq, symbol, price, CAST(1000 AS BIGINT) FROM h WHERE rn % 4 = 0 AND NOT isnan(p3) AND NOT isnan((((p3 + p2) + p1) + price) / 4) AND (((p3 + p2) + p1) + price) / 4 > p3
),
subs AS (SELECT DISTINCT subscriber, topic FROM subscriptions WHERE topic IS NOT NULL)
SELECT s.subscriber, o.topic, o.seq, o.symbol, o.price, o.amount FROM outputs o JOIN subs s ON o.topic = s.topic
