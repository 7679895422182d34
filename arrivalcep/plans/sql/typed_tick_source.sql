SELECT DISTINCT seq, symbol, price FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL
