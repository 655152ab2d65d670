-- Per symbol, side and UTC day: valid update count and distinct price levels.
SELECT symbol, side, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS updates, count(DISTINCT price) AS levels
FROM book_events WHERE ts IS NOT NULL AND price IS NOT NULL AND side IN ('bid', 'ask')
GROUP BY ALL
