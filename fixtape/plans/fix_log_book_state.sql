-- Live book levels rebuilt from the log's incremental refreshes (copies and 43=Y resends skipped).
WITH firsts AS (
    SELECT line_id, file, value FROM (
        SELECT *, min(line_id) OVER (PARTITION BY file, value) AS first_id FROM fix_lines
    ) WHERE line_id = first_id
), tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM firsts
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), hdr AS (
    SELECT line_id,
           arg_max(val, pos) FILTER (WHERE tag = '35') AS msg_type,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text,
           arg_max(val, pos) FILTER (WHERE tag = '43') AS pd
    FROM acc GROUP BY line_id
), num AS (
    SELECT *, sum(CASE WHEN tag = '279' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY line_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS k
    FROM acc
), ent AS (
    SELECT line_id, k,
           arg_max(val, pos) FILTER (WHERE tag = '279') AS action,
           arg_max(val, pos) FILTER (WHERE tag = '269') AS etype,
           arg_max(val, pos) FILTER (WHERE tag = '55') AS symbol,
           arg_max(val, pos) FILTER (WHERE tag = '270') AS px,
           arg_max(val, pos) FILTER (WHERE tag = '271') AS sz
    FROM num WHERE k > 0 GROUP BY line_id, k
), upd AS (
    SELECT e.line_id, e.k AS entry_pos,
           CASE WHEN regexp_full_match(h.time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN timezone('UTC', try_strptime(substr(h.time_text, 1, 17), '%Y%m%d-%H:%M:%S')
                     + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(h.time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END AS ts,
           e.symbol,
           CASE e.etype WHEN '0' THEN 'bid' ELSE 'ask' END AS side,
           CASE WHEN regexp_full_match(e.px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.px AS DECIMAL(18,8)) END AS price,
           CASE WHEN e.action = '2' THEN CAST(0 AS DECIMAL(18,8))
                WHEN regexp_full_match(e.sz, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.sz AS DECIMAL(18,8)) END AS qty
    FROM ent e JOIN hdr h USING (line_id)
    WHERE h.msg_type = 'X' AND e.etype IN ('0', '1') AND coalesce(h.pd, '') <> 'Y'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, side, price ORDER BY ts DESC, line_id DESC, entry_pos DESC) AS rn
    FROM upd WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
)
SELECT symbol, side, price, qty, ts FROM ranked WHERE rn = 1 AND qty > 0
