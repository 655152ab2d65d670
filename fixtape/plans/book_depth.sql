-- Best 100 live levels per symbol and side.
WITH book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, side, price, qty, ts, seq,
               row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn
        FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
    ) WHERE rn = 1 AND qty > 0
), ranked AS (
    SELECT symbol, side, price, qty,
           row_number() OVER (PARTITION BY symbol, side ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS level
    FROM book
)
SELECT symbol, side, CAST(level AS INTEGER) AS level, price, qty FROM ranked WHERE level <= 100
