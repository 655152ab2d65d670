-- Header tags of every line as typed columns; missing or malformed values are null.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), wide AS (
    SELECT line_id,
           arg_max(val, pos) FILTER (WHERE tag = '35') AS msg_type,
           arg_max(val, pos) FILTER (WHERE tag = '49') AS sender,
           arg_max(val, pos) FILTER (WHERE tag = '56') AS target,
           arg_max(val, pos) FILTER (WHERE tag = '34') AS seq_text,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text,
           arg_max(val, pos) FILTER (WHERE tag = '55') AS symbol,
           arg_max(val, pos) FILTER (WHERE tag = '43') AS dup_text
    FROM acc GROUP BY line_id
)
SELECT l.line_id, w.msg_type, w.sender, w.target,
       CASE WHEN regexp_full_match(w.seq_text, '[+-]?[0-9]+') THEN TRY_CAST(w.seq_text AS BIGINT) END AS seq_num,
       CASE WHEN regexp_full_match(w.time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN timezone('UTC', try_strptime(substr(w.time_text, 1, 17), '%Y%m%d-%H:%M:%S')
                 + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(w.time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END
           AS sending_time,
       w.symbol,
       coalesce(w.dup_text = 'Y', false) AS poss_dup
FROM fix_lines l LEFT JOIN wide w USING (line_id)
