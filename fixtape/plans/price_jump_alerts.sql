-- Trades that moved more than 2% from the symbol's previous trade.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), p AS (
    SELECT seq, symbol, ts, price, lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_price FROM trades
)
SELECT seq, symbol, ts, price, prev_price,
       CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS move
FROM p WHERE prev_price > 0 AND abs(CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE)) > 0.02
