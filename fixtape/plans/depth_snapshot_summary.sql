-- Best bid, best ask, spread, mid and visible size of every usable order-book snapshot.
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
)
SELECT s.response_id, s.symbol, s.fetched_at, a.best_bid, a.best_ask,
       CAST(a.best_ask - a.best_bid AS DECIMAL(19,8)) AS spread,
       (CAST(a.best_bid AS DOUBLE) + CAST(a.best_ask AS DOUBLE)) / 2 AS mid,
       CAST(coalesce(a.bid_qty, 0) AS DECIMAL(28,8)) AS bid_qty, CAST(coalesce(a.ask_qty, 0) AS DECIMAL(28,8)) AS ask_qty,
       CAST(coalesce(a.bid_levels, 0) AS INTEGER) AS bid_levels, CAST(coalesce(a.ask_levels, 0) AS INTEGER) AS ask_levels
FROM src s LEFT JOIN agg a USING (response_id)
