-- 20- and 50-bar simple moving averages of hourly closes.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), bars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) AS close, CAST(sum(qty) AS DECIMAL(18,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
)
SELECT symbol, bar_start, close,
       CASE WHEN count(*) OVER s >= 20 THEN avg(CAST(close AS DOUBLE)) OVER s END AS sma_short,
       CASE WHEN count(*) OVER l >= 50 THEN avg(CAST(close AS DOUBLE)) OVER l END AS sma_long
FROM bars
WINDOW s AS (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       l AS (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
