-- Runs of missing epoch-aligned candles inside each symbol and interval fetched history.
WITH src AS (
    SELECT response_id, fetched_at, symbol, bar_interval, body FROM api_responses
    WHERE endpoint = 'klines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
      AND bar_interval IN ('1m', '15m', '1h', '4h', '1d')
), el AS (
    SELECT response_id, fetched_at, symbol, bar_interval, json_array_length(body) AS elems,
           unnest(json_extract(body, '$[*]')) AS e, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS elem
    FROM src
), raw AS (
    SELECT *, TRY_CAST(e ->> '$[0]' AS BIGINT) AS st FROM el
), candles AS (
    SELECT response_id, fetched_at, symbol, bar_interval, elem, elems,
           CASE WHEN abs(st) >= 100000000000000 THEN make_timestamp(st) ELSE epoch_ms(st) END AS bar_start,
           CASE WHEN regexp_full_match(e ->> '$[1]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[1]' AS DECIMAL(18,8)) END AS open,
           CASE WHEN regexp_full_match(e ->> '$[2]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[2]' AS DECIMAL(18,8)) END AS high,
           CASE WHEN regexp_full_match(e ->> '$[3]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[3]' AS DECIMAL(18,8)) END AS low,
           CASE WHEN regexp_full_match(e ->> '$[4]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[4]' AS DECIMAL(18,8)) END AS close,
           CASE WHEN regexp_full_match(e ->> '$[5]', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e ->> '$[5]' AS DECIMAL(18,8)) END AS volume
    FROM raw WHERE st IS NOT NULL
), starts AS (
    SELECT DISTINCT symbol, bar_interval, epoch_us(bar_start) AS us,
           CASE bar_interval WHEN '1m' THEN 60000000 WHEN '15m' THEN 900000000 WHEN '1h' THEN 3600000000
                             WHEN '4h' THEN 14400000000 ELSE 86400000000 END AS step
    FROM candles
), pairs AS (
    SELECT symbol, bar_interval, step, us, lag(us) OVER (PARTITION BY symbol, bar_interval ORDER BY us) AS prev FROM starts
)
SELECT symbol, bar_interval, make_timestamp(prev + step) AS gap_start, make_timestamp(us - step) AS gap_end,
       CAST((us - prev) // step - 1 AS BIGINT) AS missing
FROM pairs WHERE prev IS NOT NULL AND us - prev > step
