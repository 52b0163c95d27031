SELECT DISTINCT ts_bucket, symbol, rule FROM (
  SELECT ts_bucket, symbol, 'open_outside' AS rule FROM candles_1s WHERE open < low OR open > high
  UNION ALL SELECT ts_bucket, symbol, 'close_outside' FROM candles_1s WHERE close < low OR close > high
  UNION ALL SELECT ts_bucket, symbol, 'low_above_high' FROM candles_1s WHERE low > high
  UNION ALL SELECT ts_bucket, symbol, 'no_ticks' FROM candles_1s WHERE tick_count < 1
  UNION ALL SELECT ts_bucket, symbol, 'not_whole_second' FROM candles_1s WHERE epoch_us(ts_bucket) % 1000000 <> 0
)
