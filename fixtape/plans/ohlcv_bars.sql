-- Hourly open, high, low, close, volume and trade count per symbol.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), bars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) AS close, CAST(sum(qty) AS DECIMAL(18,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
)
SELECT symbol, '1h' AS bar_interval, bar_start, open, high, low, close, volume, trades FROM bars
