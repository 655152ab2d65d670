-- Hourly volume-weighted average price per symbol.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
)
SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start, CAST(sum(qty) AS DECIMAL(28,8)) AS volume,
       CAST(sum(CAST(price AS DECIMAL(38,8)) * qty) AS DECIMAL(38,16)) AS notional,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(CAST(price AS DECIMAL(38,8)) * qty) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS vwap,
       count(*) AS trades
FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
