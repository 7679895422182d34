SELECT DISTINCT seq, symbol, price,
       CASE WHEN symbol IS NULL THEN 'null_symbol' ELSE 'null_price' END AS reason
FROM ticks WHERE symbol IS NULL OR price IS NULL
