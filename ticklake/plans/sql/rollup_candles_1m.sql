SELECT date_trunc('minute', ts_bucket) AS ts_bucket, symbol,
       first(open ORDER BY ts_bucket) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts_bucket) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(sum(tick_count) AS BIGINT) AS tick_count
FROM (SELECT DISTINCT * FROM candles_1s)
GROUP BY 1, 2
