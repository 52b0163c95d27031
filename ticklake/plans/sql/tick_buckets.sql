SELECT seq, symbol, ts, date_trunc('second', ts) AS ts_bucket FROM ticks
