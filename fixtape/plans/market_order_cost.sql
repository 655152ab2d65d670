-- A market order worth 10000 against the live levels of every symbol, best price first.
WITH book AS (
    SELECT symbol, side, price, qty FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
    ) WHERE rn = 1 AND qty > 0 AND price > 0
), walk AS (
    SELECT *, price * qty AS value, sum(price * qty) OVER (
        PARTITION BY symbol, side ORDER BY CASE side WHEN 'ask' THEN price ELSE -price END) AS upto
    FROM book
), taken AS (
    SELECT *, upto <= 10000 AS whole, least(value, 10000 - (upto - value)) AS part FROM walk WHERE upto - value < 10000
), orders AS (
    SELECT symbol, CASE side WHEN 'ask' THEN 'buy' ELSE 'sell' END AS side,
           CASE side WHEN 'ask' THEN min(price) ELSE max(price) END AS best_price, count(*) AS levels,
           CAST(sum(part) AS DOUBLE) AS filled,
           coalesce(CAST(sum(qty) FILTER (WHERE whole) AS DOUBLE), 0)
               + coalesce(sum(CAST(part AS DOUBLE) / CAST(price AS DOUBLE)) FILTER (WHERE NOT whole), 0) AS qty,
           sum(part) >= 10000 AS complete
    FROM taken GROUP BY symbol, side
)
SELECT symbol, side, best_price, levels, filled, qty, filled / qty AS avg_price, complete FROM orders
