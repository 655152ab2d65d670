-- Hourly buy versus sell aggressor volume per symbol.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), g AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           CAST(coalesce(sum(qty) FILTER (WHERE aggressor = 'buy'), 0) AS DECIMAL(28,8)) AS buy_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE aggressor = 'sell'), 0) AS DECIMAL(28,8)) AS sell_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE aggressor IS NULL OR aggressor NOT IN ('buy', 'sell')), 0) AS DECIMAL(28,8)) AS unknown_qty
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
)
SELECT *, CASE WHEN buy_qty + sell_qty <> 0
               THEN CAST(buy_qty - sell_qty AS DOUBLE) / CAST(buy_qty + sell_qty AS DOUBLE) END AS imbalance
FROM g
