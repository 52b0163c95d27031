WITH c AS (
  SELECT count(DISTINCT ts_bucket) AS candle_rows, min(ts_bucket) AS first_bucket, max(ts_bucket) AS last_bucket,
         arg_max(close, ts_bucket) AS last_close
  FROM candles_1s WHERE symbol = 'QXR' AND ts_bucket >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE)
), t AS (
  SELECT count(*) AS total_ticks,
       count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE order_type = 'LIMIT') AS limits,
       count(*) FILTER (WHERE order_type = 'MARKET') AS markets,
       coalesce(CAST(sum(price) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_price
  FROM ticks WHERE symbol = 'QXR' AND ts >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE)
)
SELECT candle_rows, first_bucket, last_bucket, last_close, total_ticks, cancels, limits, markets, avg_price,
       coalesce(CAST(cancels AS DOUBLE) / nullif(total_ticks, 0), 0.0) AS cancel_ratio,
       round_even(coalesce(CAST(cancels AS DOUBLE) / nullif(total_ticks, 0), 0.0) * 100, 1) AS cancel_pct
FROM c, t
