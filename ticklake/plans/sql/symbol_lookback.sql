SELECT seq, batch_id, ts, symbol, side, price, size, order_type, order_id FROM ticks
WHERE symbol = 'QXR' AND ts >= (TIMESTAMPTZ '2026-03-10 18:00:00+00' - INTERVAL 5 MINUTE)
