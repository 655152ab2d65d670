-- One row per side and level of every successful order-book body, numbered in body order.
WITH src AS (
    SELECT response_id, fetched_at, symbol, body FROM api_responses
    WHERE endpoint = 'depth' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
               AND coalesce(json_type(body, '$.bids') = 'ARRAY', false)
               AND coalesce(json_type(body, '$.asks') = 'ARRAY', false) ELSE false END
), sides AS (
    SELECT response_id, fetched_at, symbol, TRY_CAST(body ->> '$.lastUpdateId' AS BIGINT) AS last_update_id,
           'bid' AS side, json_extract(body, '$.bids[*]') AS arr FROM src
    UNION ALL
    SELECT response_id, fetched_at, symbol, TRY_CAST(body ->> '$.lastUpdateId' AS BIGINT) AS last_update_id,
           'ask' AS side, json_extract(body, '$.asks[*]') AS arr FROM src
), el AS (
    SELECT response_id, fetched_at, symbol, last_update_id, side,
           unnest(arr) AS e, unnest(range(1, len(arr) + 1)) AS level
    FROM sides
)
SELECT response_id, fetched_at, symbol, last_update_id, side, CAST(level AS INTEGER) AS level,
       CASE WHEN regexp_full_match(e ->> '$[0]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[0]' AS DECIMAL(18,8)) END AS price,
       CASE WHEN regexp_full_match(e ->> '$[1]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[1]' AS DECIMAL(18,8)) END AS qty
FROM el
