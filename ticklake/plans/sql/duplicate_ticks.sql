SELECT min(seq) AS first_seq, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       count(*) - 1 AS extra_ticks,
       CASE WHEN order_type = 'CANCEL' THEN 0 ELSE (count(*) - 1) * size END AS extra_volume
FROM ticks
GROUP BY ts, symbol, side, price, size, order_type, order_id
HAVING count(*) > 1
