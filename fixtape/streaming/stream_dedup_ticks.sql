-- One row per distinct trade sequence number, as the de-duplicating stream emits them.
SELECT DISTINCT seq, ts, received_at, symbol, price, qty, aggressor FROM trade_ticks
