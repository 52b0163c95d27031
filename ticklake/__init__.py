"""ticklake: market order ticks on Spark.

Decode and validate JSON tick feeds, store ticks and one-second OHLCV
candles that stay correct under late data and retried batches, and answer
per-symbol lookback queries (candle series, order-type counts, mean price,
cancel ratio) with the same DataFrame operators in batch and in Structured
Streaming.
"""
