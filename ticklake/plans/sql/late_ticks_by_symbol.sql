WITH b AS (SELECT symbol, batch_id, max(ts) AS bmax FROM ticks GROUP BY 1, 2),
m AS (SELECT symbol, batch_id,
             max(bmax) OVER (PARTITION BY symbol ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b)
SELECT t.symbol, count(*) AS ticks, count(*) FILTER (WHERE t.ts < m.mark) AS late_ticks,
       max((epoch_us(m.mark) - epoch_us(t.ts)) / 1e6) FILTER (WHERE t.ts < m.mark) AS max_lateness_s
FROM ticks t JOIN m USING (symbol, batch_id)
GROUP BY t.symbol
