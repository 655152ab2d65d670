-- Hourly trade bars per symbol from the bus, one document per symbol and hour; retried values count once.
WITH rec AS (
    SELECT min("partition") AS "partition", min("offset") AS "offset", min(coalesce(try(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x01', chr(1)))) AS text FROM feed_records
    WHERE topic = 'md.fix.incremental' AND value IS NOT NULL
    GROUP BY value
), tok AS (
    SELECT "partition", "offset",
           unnest(string_split(text, chr(1))) AS token,
           unnest(range(len(string_split(text, chr(1))))) AS pos
    FROM rec
), acc AS (
    SELECT "partition", "offset", pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), hdr AS (
    SELECT "partition", "offset", arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text
    FROM acc GROUP BY "partition", "offset"
), num AS (
    SELECT *, sum(CASE WHEN tag = '279' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "partition", "offset" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS k
    FROM acc
), ent AS (
    SELECT "partition", "offset", k,
           arg_max(val, pos) FILTER (WHERE tag = '269') AS etype,
           arg_max(val, pos) FILTER (WHERE tag = '55') AS symbol,
           arg_max(val, pos) FILTER (WHERE tag = '270') AS px,
           arg_max(val, pos) FILTER (WHERE tag = '271') AS sz
    FROM num WHERE k > 0 GROUP BY "partition", "offset", k
), ticks AS (
    SELECT e."partition", e."offset", CAST(e.k AS INTEGER) AS entry_pos,
           CASE WHEN regexp_full_match(h.time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN timezone('UTC', try_strptime(substr(h.time_text, 1, 17), '%Y%m%d-%H:%M:%S')
                     + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(h.time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END AS ts,
           e.symbol,
           CASE WHEN regexp_full_match(e.px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.px AS DECIMAL(18,8)) END AS price,
           CASE WHEN regexp_full_match(e.sz, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.sz AS DECIMAL(18,8)) END AS qty
    FROM ent e JOIN hdr h USING ("partition", "offset")
    WHERE e.etype = '2'
), bars AS (
    SELECT symbol, date_trunc('hour', ts) AS bar_start,
           first(price ORDER BY ts, "offset", entry_pos) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, "offset", entry_pos) AS close, TRY_CAST(sum(qty) AS DECIMAL(18,8)) AS volume,
           count(*) AS trades
    FROM ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
    GROUP BY symbol, date_trunc('hour', ts)
)
SELECT symbol || '|' || strftime(bar_start, '%Y-%m-%dT%H:%M:%SZ') AS doc_id, symbol, bar_start,
       open, high, low, close, volume, trades
FROM bars
