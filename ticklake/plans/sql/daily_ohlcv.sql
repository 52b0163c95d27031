SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date, symbol,
       first(price ORDER BY ts, seq) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS open,
       max(price) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS high,
       min(price) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS low,
       last(price ORDER BY ts, seq) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS close,
       CAST(coalesce(sum(size) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL'), 0) AS BIGINT) AS volume,
       count(*) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS trades,
       count(*) AS total_ticks,
       count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels
FROM ticks
GROUP BY 1, 2
