-- Exchange hourly candles against hourly candles rebuilt from the trade feed.
WITH src AS (
    SELECT response_id, fetched_at, symbol, bar_interval, body FROM api_responses
    WHERE endpoint = 'klines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
      AND bar_interval = '1h'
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
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, bar_start
                                     ORDER BY fetched_at DESC, response_id DESC, elem DESC) AS rn
        FROM candles WHERE elem < elems - 1
    ) WHERE rn = 1
), trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), tbars AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', ts)) AS bar_start,
           last(price ORDER BY ts, seq) AS tick_close, CAST(sum(qty) AS DECIMAL(28,8)) AS tick_volume
    FROM trades GROUP BY symbol, date_trunc('hour', timezone('UTC', ts))
)
SELECT coalesce(k.symbol, t.symbol) AS symbol, coalesce(k.bar_start, t.bar_start) AS bar_start,
       k.symbol IS NOT NULL AS in_klines, t.symbol IS NOT NULL AS in_ticks,
       k.close AS kline_close, t.tick_close,
       CAST(t.tick_close - k.close AS DECIMAL(19,8)) AS close_diff,
       CAST(t.tick_volume - k.volume AS DECIMAL(29,8)) AS volume_diff
FROM latest k FULL OUTER JOIN tbars t ON k.symbol = t.symbol AND k.bar_start = t.bar_start
