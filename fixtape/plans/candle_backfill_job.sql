-- Hourly candles fetched after they closed, with missing hours filled from trades.
WITH src AS (
    SELECT response_id, fetched_at, upper(trim(symbol, ' ')) AS symbol, body FROM api_responses
    WHERE endpoint = 'klines' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
      AND bar_interval = '1h'
), el AS (
    SELECT response_id, fetched_at, symbol, unnest(json_extract(body, '$[*]')) AS e,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS elem
    FROM src WHERE symbol <> ''
), candles AS (
    SELECT response_id, fetched_at, symbol, elem, timezone('UTC', make_timestamp(TRY_CAST(e ->> '$[0]' AS BIGINT))) AS bar_start,
           [CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v AS DECIMAL(18,8)) END
            FOR v IN [e ->> '$[1]', e ->> '$[2]', e ->> '$[3]', e ->> '$[4]', e ->> '$[5]']] AS c
    FROM el
), exchange AS (
    SELECT symbol, bar_start, arg_max(c, (fetched_at, response_id, elem)) AS c FROM candles
    WHERE bar_start + INTERVAL 1 HOUR <= fetched_at AND len(list_filter(c, lambda x: x IS NULL)) = 0
    GROUP BY symbol, bar_start
), ticks AS (
    SELECT DISTINCT seq, ts, upper(trim(symbol, ' ')) AS symbol, price, qty FROM trade_ticks
    WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND trim(symbol, ' ') <> ''
), trades AS (
    SELECT symbol, date_trunc('hour', ts) AS bar_start,
           [first(price ORDER BY ts, seq), max(price), min(price), last(price ORDER BY ts, seq), CAST(sum(qty) AS DECIMAL(18,8))] AS c
    FROM ticks GROUP BY symbol, date_trunc('hour', ts)
), bars AS (
    SELECT symbol, bar_start, c, 'exchange' AS source FROM exchange
    UNION ALL
    SELECT symbol, bar_start, c, 'trades' FROM trades ANTI JOIN exchange USING (symbol, bar_start)
)
SELECT symbol, bar_start, c[1] AS open, c[2] AS high, c[3] AS low, c[4] AS close, c[5] AS volume, source FROM bars
