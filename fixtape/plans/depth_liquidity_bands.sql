-- Visible size within 10, 50, 100 and 500 basis points of mid in the current book.
WITH book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, side, price, qty, ts, seq,
               row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn
        FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
    ) WHERE rn = 1 AND qty > 0
), q AS (
    SELECT symbol, max(price) FILTER (WHERE side = 'bid') + min(price) FILTER (WHERE side = 'ask') AS twice_mid
    FROM book GROUP BY symbol
    HAVING count(*) FILTER (WHERE side = 'bid') > 0 AND count(*) FILTER (WHERE side = 'ask') > 0
), grid AS (
    SELECT q.symbol, s.side, b.band_bps, q.twice_mid FROM q, (VALUES ('bid'), ('ask')) s(side),
           (VALUES (10), (50), (100), (500)) b(band_bps)
)
SELECT g.symbol, g.side, CAST(g.band_bps AS INTEGER) AS band_bps,
       CAST(coalesce(sum(k.qty), 0) AS DECIMAL(28,8)) AS qty,
       coalesce(sum(CAST(k.price AS DOUBLE) * CAST(k.qty AS DOUBLE)), 0.0) AS notional,
       count(k.price) AS levels
FROM grid g LEFT JOIN book k
  ON k.symbol = g.symbol AND k.side = g.side
 AND abs(2 * k.price - g.twice_mid) * 10000 <= g.twice_mid * g.band_bps
GROUP BY g.symbol, g.side, g.band_bps
