-- Snapshots and current books whose best bid is at or above the best ask.
WITH src AS (
    SELECT response_id, fetched_at, symbol, body FROM api_responses
    WHERE endpoint = 'depth' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
               AND coalesce(json_type(body, '$.bids') = 'ARRAY', false)
               AND coalesce(json_type(body, '$.asks') = 'ARRAY', false) ELSE false END
), sides AS (
    SELECT response_id, 'bid' AS side, unnest(json_extract(body, '$.bids[*]')) AS e FROM src
    UNION ALL
    SELECT response_id, 'ask' AS side, unnest(json_extract(body, '$.asks[*]')) AS e FROM src
), lv AS (
    SELECT response_id, side,
           CASE WHEN regexp_full_match(e ->> '$[0]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[0]' AS DECIMAL(18,8)) END AS price,
           CASE WHEN regexp_full_match(e ->> '$[1]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[1]' AS DECIMAL(18,8)) END AS qty
    FROM sides
), agg AS (
    SELECT response_id,
           max(price) FILTER (WHERE side = 'bid') AS best_bid,
           min(price) FILTER (WHERE side = 'ask') AS best_ask,
           sum(qty) FILTER (WHERE side = 'bid') AS bid_qty,
           sum(qty) FILTER (WHERE side = 'ask') AS ask_qty,
           count(*) FILTER (WHERE side = 'bid') AS bid_levels,
           count(*) FILTER (WHERE side = 'ask') AS ask_levels
    FROM lv WHERE price IS NOT NULL AND qty IS NOT NULL GROUP BY response_id
), snap AS (
    SELECT s.response_id, s.symbol, a.best_bid, a.best_ask FROM src s JOIN agg a USING (response_id)
), book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT symbol, side, price, qty,
               row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, seq DESC) AS rn
        FROM book_events
        WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
    ) WHERE rn = 1 AND qty > 0
), cur AS (
    SELECT symbol, max(price) FILTER (WHERE side = 'bid') AS best_bid, min(price) FILTER (WHERE side = 'ask') AS best_ask
    FROM book GROUP BY symbol
)
SELECT 'snapshot' AS source, symbol, CAST(response_id AS VARCHAR) AS ref, best_bid, best_ask,
       CAST(best_bid - best_ask AS DECIMAL(19,8)) AS crossed_by
FROM snap WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL AND best_bid >= best_ask
UNION ALL
SELECT 'book' AS source, symbol, 'current' AS ref, best_bid, best_ask, CAST(best_bid - best_ask AS DECIMAL(19,8)) AS crossed_by
FROM cur WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL AND best_bid >= best_ask
