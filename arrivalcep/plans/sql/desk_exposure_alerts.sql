WITH orders AS (
    SELECT DISTINCT seq, sender, CASE WHEN event_type = 'Buy' THEN amount ELSE -amount END AS signed FROM bus_events
    WHERE event_type IN ('Buy', 'Sell') AND sender IS NOT NULL AND amount IS NOT NULL
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY sender ORDER BY seq) - 1) // 10 AS chunk FROM orders
),
balances AS (
    SELECT *, sum(signed) OVER (PARTITION BY sender, chunk ORDER BY seq) AS balance FROM numbered
)
SELECT sender, min(seq) AS first_seq, max(seq) AS last_seq, CAST(arg_max(balance, seq) AS BIGINT) AS balance,
       CAST(max(abs(balance)) AS BIGINT) AS peak
FROM balances GROUP BY sender, chunk HAVING count(*) = 10 AND max(abs(balance)) > 10000
