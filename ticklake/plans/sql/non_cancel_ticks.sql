SELECT seq, batch_id, ts, symbol, side, price, size, order_type, order_id FROM ticks WHERE order_type IS DISTINCT FROM 'CANCEL'
