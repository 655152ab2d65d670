-- Log return of each hourly close over the previous existing bar of the symbol.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), bars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) AS close, CAST(sum(qty) AS DECIMAL(18,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
), rets AS (
    SELECT symbol, bar_start, close, lag(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS prev_close,
           lag(bar_start) OVER (PARTITION BY symbol ORDER BY bar_start) AS prev_start
    FROM bars
), returns AS (
    SELECT symbol, bar_start, close, prev_close,
           CASE WHEN close > 0 AND prev_close > 0 THEN ln(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE)) END AS log_return
    FROM rets WHERE prev_start IS NOT NULL
)
SELECT symbol, bar_start, close, prev_close, log_return FROM returns
