-- Change of each listed price over the symbol's previous price-list snapshot.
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
), pairs AS (
    SELECT symbol, response_id, ts, price,
           lag(price) OVER (PARTITION BY symbol ORDER BY ts, response_id) AS prev_price
    FROM listed
)
SELECT symbol, response_id, ts, price, prev_price, CAST(price - prev_price AS DECIMAL(19,8)) AS change,
       CASE WHEN prev_price <> 0 THEN CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) END AS pct_change
FROM pairs WHERE prev_price IS NOT NULL
