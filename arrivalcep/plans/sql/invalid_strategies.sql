SELECT strategy_id, name, window_size, order_size, symbol,
       CASE WHEN window_size IS NULL OR window_size < 2 THEN 'window_size_below_2'
            WHEN order_size IS NULL THEN 'order_size_missing'
            ELSE 'order_size_not_positive' END AS reason
FROM strategies
WHERE window_size IS NULL OR window_size < 2 OR order_size IS NULL OR order_size <= 0
