WITH r AS (
  SELECT request_id, symbol, requested_at - lookback_min * INTERVAL 1 MINUTE AS cutoff FROM snapshot_requests
), c AS (
  SELECT r.request_id, count(DISTINCT k.ts_bucket) AS candle_rows, arg_max(k.close, k.ts_bucket) AS last_close
  FROM r JOIN candles_1s k ON k.symbol = r.symbol AND k.ts_bucket >= r.cutoff
  GROUP BY r.request_id
), t AS (
  SELECT r.request_id, count(*) AS total_ticks,
       count(*) FILTER (WHERE k.order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE k.order_type = 'LIMIT') AS limits,
       count(*) FILTER (WHERE k.order_type = 'MARKET') AS markets,
       coalesce(CAST(sum(k.price) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_price
  FROM r JOIN ticks k ON k.symbol = r.symbol AND k.ts >= r.cutoff
  GROUP BY r.request_id
)
SELECT r.request_id, coalesce(c.candle_rows, 0) AS candle_rows, c.last_close,
       coalesce(t.total_ticks, 0) AS total_ticks, coalesce(t.cancels, 0) AS cancels,
       coalesce(t.limits, 0) AS limits, coalesce(t.markets, 0) AS markets,
       coalesce(t.avg_price, 0.0) AS avg_price,
       coalesce(CAST(t.cancels AS DOUBLE) / nullif(t.total_ticks, 0), 0.0) AS cancel_ratio
FROM r LEFT JOIN c USING (request_id) LEFT JOIN t USING (request_id)
