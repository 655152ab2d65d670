-- Continuous hourly candles per symbol, empty hours filled from the previous close.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), bars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, seq) AS close, CAST(sum(qty) AS DECIMAL(18,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
), spans AS (
    SELECT symbol, min(bar_start) AS lo, max(bar_start) AS hi FROM bars GROUP BY symbol
), grid AS (
    SELECT symbol, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS bar_start FROM spans
), joined AS (
    SELECT g.symbol, g.bar_start, b.open, b.high, b.low, b.close, b.volume, b.trades,
           last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.bar_start
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
    FROM grid g LEFT JOIN bars b USING (symbol, bar_start)
)
SELECT symbol, bar_start, coalesce(open, carried) AS open, coalesce(high, carried) AS high,
       coalesce(low, carried) AS low, coalesce(close, carried) AS close,
       coalesce(volume, CAST(0 AS DECIMAL(18,8))) AS volume, coalesce(trades, 0) AS trades, open IS NULL AS filled
FROM joined
