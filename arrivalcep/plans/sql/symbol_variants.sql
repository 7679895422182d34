WITH prices AS (
    SELECT DISTINCT seq, symbol, price FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
per_variant AS (
    SELECT upper(trim(replace(symbol, chr(160), ' '))) AS code, symbol, count(*) AS n
    FROM prices GROUP BY 1, 2
)
SELECT code, count(*) AS variants, list_sort(list(symbol)) AS spellings, sum(n) AS events
FROM per_variant GROUP BY code HAVING count(*) > 1
