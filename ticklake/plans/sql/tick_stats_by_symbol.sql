SELECT symbol, count(*) AS total_ticks,
       count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE order_type = 'LIMIT') AS limits,
       count(*) FILTER (WHERE order_type = 'MARKET') AS markets,
       coalesce(CAST(sum(price) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_price,
       CAST(count(*) FILTER (WHERE order_type = 'CANCEL') AS DOUBLE) / count(*) AS cancel_ratio
FROM ticks
WHERE ts >= TIMESTAMPTZ '2026-03-10 13:30:00+00' AND ts < TIMESTAMPTZ '2026-03-10 20:00:00+00'
GROUP BY symbol
