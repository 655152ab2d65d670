-- Recursive 20-span exponential moving average of hourly closes, per symbol.
WITH RECURSIVE trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), bars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) AS close, CAST(sum(qty) AS DECIMAL(18,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
), numbered AS (
    SELECT symbol, bar_start, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS i FROM bars
), rec AS (
    SELECT symbol, bar_start, close, i, CAST(close AS DOUBLE) AS ema FROM numbered WHERE i = 1
    UNION ALL
    SELECT n.symbol, n.bar_start, n.close, n.i, (2.0 / 21) * CAST(n.close AS DOUBLE) + (1 - 2.0 / 21) * r.ema
    FROM rec r JOIN numbered n ON n.symbol = r.symbol AND n.i = r.i + 1
)
SELECT symbol, bar_start, close, ema FROM rec
