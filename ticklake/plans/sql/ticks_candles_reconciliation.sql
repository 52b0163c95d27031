WITH t AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date, symbol,
         count(*) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL') AS tick_trades,
         CAST(coalesce(sum(size) FILTER (WHERE order_type IS DISTINCT FROM 'CANCEL'), 0) AS BIGINT) AS tick_volume
  FROM ticks GROUP BY 1, 2
), c AS (
  SELECT CAST(ts_bucket AT TIME ZONE 'UTC' AS DATE) AS trade_date, symbol,
         CAST(sum(tick_count) AS BIGINT) AS candle_trades, CAST(sum(volume) AS BIGINT) AS candle_volume
  FROM candles_1s GROUP BY 1, 2
)
SELECT trade_date, symbol, coalesce(tick_trades, 0) AS tick_trades, coalesce(tick_volume, 0) AS tick_volume,
       coalesce(candle_trades, 0) AS candle_trades, coalesce(candle_volume, 0) AS candle_volume,
       coalesce(tick_trades, 0) = coalesce(candle_trades, 0) AND coalesce(tick_volume, 0) = coalesce(candle_volume, 0) AS matches
FROM t FULL OUTER JOIN c USING (trade_date, symbol)
