-- Trades (269 = 2) of incremental-refresh entries in the log, typed.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), hdr AS (
    SELECT line_id,
           arg_max(val, pos) FILTER (WHERE tag = '35') AS msg_type,
           arg_max(val, pos) FILTER (WHERE tag = '34') AS seq_text,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text
    FROM acc GROUP BY line_id
), num AS (
    SELECT *, sum(CASE WHEN tag = '279' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY line_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS k
    FROM acc
), ent AS (
    SELECT line_id, k,
           arg_max(val, pos) FILTER (WHERE tag = '269') AS etype,
           arg_max(val, pos) FILTER (WHERE tag = '55') AS symbol,
           arg_max(val, pos) FILTER (WHERE tag = '270') AS px,
           arg_max(val, pos) FILTER (WHERE tag = '271') AS sz
    FROM num WHERE k > 0 GROUP BY line_id, k
)
SELECT e.line_id, CAST(e.k AS INTEGER) AS entry_pos, l.file,
       CASE WHEN regexp_full_match(h.seq_text, '[+-]?[0-9]+') THEN TRY_CAST(h.seq_text AS BIGINT) END AS seq_num,
       CASE WHEN regexp_full_match(h.time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN timezone('UTC', try_strptime(substr(h.time_text, 1, 17), '%Y%m%d-%H:%M:%S')
                 + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(h.time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END AS ts,
       e.symbol,
       CASE WHEN regexp_full_match(e.px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.px AS DECIMAL(18,8)) END AS price,
       CASE WHEN regexp_full_match(e.sz, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.sz AS DECIMAL(18,8)) END AS qty
FROM ent e JOIN hdr h USING (line_id) JOIN fix_lines l USING (line_id)
WHERE h.msg_type = 'X' AND e.etype = '2'
