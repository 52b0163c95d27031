SELECT DISTINCT ts_bucket, open, high, low, close, volume, tick_count FROM candles_1s
WHERE symbol = 'QXR' AND ts_bucket >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE)
ORDER BY ts_bucket
