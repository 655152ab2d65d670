-- Listed prices of successful price-list bodies, one row per object element with a string symbol.
WITH src AS (
    SELECT response_id, fetched_at, body FROM api_responses
    WHERE endpoint = 'ticker' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
), el AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$[*]')) AS e FROM src
)
SELECT response_id, fetched_at AS ts, e ->> '$.symbol' AS symbol,
       CASE WHEN regexp_full_match(e ->> '$.price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(e ->> '$.price' AS DECIMAL(18,8)) END AS price
FROM el
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR'
