SELECT 'ticks' AS table_name, count(*) AS row_count FROM ticks
UNION ALL
SELECT 'candles_1s', count(*) FROM candles_1s
