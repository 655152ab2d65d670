-- Bars that close with every further 10 of traded value: a trade belongs to the multiple of
-- 10 that the value before it has reached.
WITH trades AS (
    SELECT DISTINCT seq, ts, symbol, price, qty, CAST(CAST(price AS DECIMAL(19,8)) * qty AS DECIMAL(38,16)) AS value FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND qty > 0
), run AS (
    SELECT *, sum(value) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS after FROM trades
), placed AS (
    SELECT *, (after - value) - (after - value) % 10 AS reached FROM run
), bars AS (
    SELECT symbol, reached, min(ts) AS first_ts, max(ts) AS last_ts, first(price ORDER BY ts, seq) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts, seq) AS close, sum(qty) AS volume, sum(value) AS value, count(*) AS trades,
           max(after) - reached >= 10 AS closed
    FROM placed GROUP BY symbol, reached
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY reached) AS bar_no, first_ts, last_ts, open, high, low, close,
       volume, value, trades, closed
FROM bars
