-- Size imbalance between the best ten bid and ask levels of every symbol.
WITH book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, side, price, qty, ts, seq,
               row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn
        FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
    ) WHERE rn = 1 AND qty > 0
), ranked AS (
    SELECT symbol, side, qty,
           row_number() OVER (PARTITION BY symbol, side ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
    FROM book
), g AS (
    SELECT symbol, CAST(coalesce(sum(qty) FILTER (WHERE side = 'bid'), 0) AS DECIMAL(28,8)) AS bid_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE side = 'ask'), 0) AS DECIMAL(28,8)) AS ask_qty
    FROM ranked WHERE level <= 10 GROUP BY symbol
)
SELECT symbol, bid_qty, ask_qty,
       CASE WHEN bid_qty + ask_qty <> 0 THEN CAST(bid_qty - ask_qty AS DOUBLE) / CAST(bid_qty + ask_qty AS DOUBLE) END AS imbalance
FROM g
