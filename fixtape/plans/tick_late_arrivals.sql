-- Distinct trades that reached the archive more than ten minutes after they happened.
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE ts IS NOT NULL)
SELECT seq, symbol, ts, received_at, epoch_us(received_at) - epoch_us(ts) AS delay_us
FROM t WHERE epoch_us(received_at) - epoch_us(ts) > 600000000
