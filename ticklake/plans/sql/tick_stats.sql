SELECT count(*) AS total_ticks,
       count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels,
       count(*) FILTER (WHERE order_type = 'LIMIT') AS limits,
       count(*) FILTER (WHERE order_type = 'MARKET') AS markets,
       coalesce(CAST(sum(price) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_price
FROM ticks WHERE symbol = 'QXR' AND ts >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE)
