-- One row per distinct trade sequence number, all columns unchanged.
SELECT DISTINCT seq, ts, received_at, symbol, price, qty, aggressor FROM trade_ticks
