-- Per UTC day, the ten symbols with the largest traded notional.
WITH trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), g AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol, CAST(sum(CAST(price AS DECIMAL(38,8)) * qty) AS DECIMAL(38,16)) AS notional,
           CAST(sum(qty) AS DECIMAL(28,8)) AS volume, count(*) AS trades
    FROM trades GROUP BY CAST(timezone('UTC', ts) AS DATE), symbol
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY notional DESC, symbol) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, notional, volume, trades FROM r WHERE rank <= 10
