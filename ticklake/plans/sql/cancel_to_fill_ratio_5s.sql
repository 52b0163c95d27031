WITH s AS (
  SELECT DISTINCT symbol, date_trunc('second', ts) AS ts_bucket FROM ticks
)
SELECT s.ts_bucket, s.symbol,
       count(*) FILTER (WHERE t.order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE t.order_type IS DISTINCT FROM 'CANCEL') AS fills,
       CAST(count(*) FILTER (WHERE t.order_type = 'CANCEL') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE t.order_type IS DISTINCT FROM 'CANCEL'), 0) AS ratio
FROM s JOIN ticks t ON t.symbol = s.symbol
  AND t.ts >= s.ts_bucket - INTERVAL 4 SECOND AND t.ts < s.ts_bucket + INTERVAL 1 SECOND
GROUP BY 1, 2
