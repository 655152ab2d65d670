-- Exact nearest-rank trade size quantiles per symbol and UTC day.
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL AND qty IS NOT NULL),
r AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, qty,
           row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY qty) AS k,
           count(*) OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE)) AS n
    FROM t
)
SELECT symbol, day, max(n) AS trades, min(qty) AS min_qty,
       min(qty) FILTER (WHERE k * 100 >= n * 50) AS p50,
       min(qty) FILTER (WHERE k * 100 >= n * 90) AS p90,
       min(qty) FILTER (WHERE k * 100 >= n * 99) AS p99,
       max(qty) AS max_qty
FROM r GROUP BY symbol, day
