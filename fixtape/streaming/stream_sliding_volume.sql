-- Traded volume per symbol over one-hour windows starting every five minutes.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), w AS (
    SELECT symbol, qty, epoch_us(ts) - epoch_us(ts) % 300000000 - k * 300000000 AS start_us
    FROM trades, range(12) r(k)
)
SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       CAST(sum(qty) AS DECIMAL(28,8)) AS volume, count(*) AS trades
FROM w GROUP BY symbol, start_us
