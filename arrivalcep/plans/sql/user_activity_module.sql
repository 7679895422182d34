WITH known AS (
    SELECT DISTINCT event_id, user_id, event_type, value FROM events
    WHERE event_type IN ('purchase', 'error') AND user_id IS NOT NULL AND value IS NOT NULL
),
h AS (
    SELECT *, row_number() OVER w AS rn, lag(value, 1) OVER w AS v1, lag(value, 2) OVER w AS v2, lag(value, 3) OVER w AS v3,
           lag(event_id, 3) OVER w AS first_id
    FROM known WHERE event_type = 'purchase' WINDOW w AS (PARTITION BY user_id ORDER BY event_id, value)
),
paired AS (
    SELECT e.event_id AS first_id, e.user_id, e.value, min({'id': p.event_id, 'value': p.value}) AS next
    FROM known e JOIN known p ON p.user_id = e.user_id AND p.event_id >= e.event_id
    WHERE e.event_type = 'error' AND p.event_type = 'purchase' GROUP BY e.event_id, e.user_id, e.value
)
SELECT 'Rising' AS topic, event_id, first_id, user_id, (((v3 + v2) + v1) + value) / 4 AS value FROM h
WHERE rn % 4 = 0 AND NOT isnan(v3) AND NOT isnan((((v3 + v2) + v1) + value) / 4) AND (((v3 + v2) + v1) + value) / 4 > v3
UNION ALL
SELECT 'Recovery', next.id, first_id, user_id, next.value FROM paired
