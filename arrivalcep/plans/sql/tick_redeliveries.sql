SELECT seq, first(symbol) AS symbol, count(*) AS copies FROM ticks GROUP BY seq HAVING count(*) > 1
