-- Per UTC day, symbols holding at least 1% of the day's distinct trades, with exact counts.
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL),
g AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol, count(*) AS est_trades FROM t GROUP BY ALL),
s AS (SELECT *, sum(est_trades) OVER (PARTITION BY day) AS day_trades FROM g)
SELECT day, symbol, est_trades, CAST(day_trades AS BIGINT) AS day_trades FROM s WHERE est_trades >= day_trades * 0.01
