-- Each listed price with the last trade of its symbol at or before the snapshot time.
WITH src AS (
    SELECT response_id, fetched_at, body FROM api_responses
    WHERE endpoint = 'ticker' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), el AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$[*]')) AS e,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS elem FROM src
), priced AS (
    SELECT response_id, fetched_at, elem, e ->> '$.symbol' AS symbol,
           CASE WHEN regexp_full_match(e ->> '$.price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(e ->> '$.price' AS DECIMAL(18,8)) END AS price
    FROM el WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR'
), listed AS (
    SELECT response_id, symbol, max(fetched_at) AS ts, arg_max(price, elem) AS price
    FROM priced WHERE price IS NOT NULL GROUP BY response_id, symbol
), trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), matched AS (
    SELECT l.response_id, l.symbol, l.ts AS fetched_at, l.price, m.ts AS last_trade_ts, m.price AS last_trade_price
    FROM listed l LEFT JOIN LATERAL (
        SELECT t.ts, t.price FROM trades t WHERE t.symbol = l.symbol AND t.ts <= l.ts
        ORDER BY t.ts DESC, t.seq DESC LIMIT 1
    ) m ON true
)
SELECT response_id, symbol, fetched_at, price, last_trade_ts, last_trade_price,
       CAST(price - last_trade_price AS DECIMAL(19,8)) AS diff,
       CASE WHEN last_trade_price <> 0 THEN CAST(price - last_trade_price AS DOUBLE) / CAST(last_trade_price AS DOUBLE) END AS pct_diff
FROM matched
