-- Per UTC day, the ten symbols whose listed price moved most from first to last snapshot.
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
), daily AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol,
           arg_min(price, struct_pack(t := ts, r := response_id)) AS first_price,
           arg_max(price, struct_pack(t := ts, r := response_id)) AS last_price, count(*) AS n
    FROM listed GROUP BY CAST(timezone('UTC', ts) AS DATE), symbol
), moves AS (
    SELECT day, symbol, first_price, last_price,
           CAST(last_price - first_price AS DOUBLE) / CAST(first_price AS DOUBLE) AS pct_change
    FROM daily WHERE n > 1 AND first_price <> 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY abs(pct_change) DESC, symbol) AS rank FROM moves
)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, first_price, last_price, pct_change FROM ranked WHERE rank <= 10
