SELECT total_ticks, cancels,
       coalesce(CAST(cancels AS DOUBLE) / nullif(total_ticks, 0), 0.0) AS cancel_ratio,
       round_even(coalesce(CAST(cancels AS DOUBLE) / nullif(total_ticks, 0), 0.0) * 100, 1) AS cancel_pct
FROM (SELECT count(*) AS total_ticks, count(*) FILTER (WHERE order_type = 'CANCEL') AS cancels
      FROM ticks WHERE symbol = 'QXR' AND ts >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE))
