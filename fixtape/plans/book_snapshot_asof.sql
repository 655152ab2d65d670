-- The live book as it stood at 2024-03-10 12:00 UTC.
WITH book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, side, price, qty, ts, seq,
               row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn
        FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
          AND ts <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
    ) WHERE rn = 1 AND qty > 0
)
SELECT symbol, side, price, qty, ts FROM book
