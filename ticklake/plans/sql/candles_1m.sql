SELECT date_trunc('minute', ts) AS ts_bucket, symbol,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS tick_count
FROM ticks
WHERE order_type IS DISTINCT FROM 'CANCEL'
GROUP BY 1, 2
