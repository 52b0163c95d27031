SELECT date_trunc('minute', ts) AS minute, symbol, count(*) AS total_ticks,
       count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE order_type = 'LIMIT') AS limits,
       count(*) FILTER (WHERE order_type = 'MARKET') AS markets,
       count(*) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL' AND order_type IS DISTINCT FROM 'LIMIT'
                          AND order_type IS DISTINCT FROM 'MARKET') AS other_types,
       CAST(count(*) FILTER (WHERE order_type = 'CANCEL') AS DOUBLE) / count(*) AS cancel_ratio
FROM ticks
GROUP BY 1, 2
