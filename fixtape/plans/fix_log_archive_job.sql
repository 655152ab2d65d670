-- Every line as a stored message: typed header fields, trading day of the file and the tag map.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), last AS (
    SELECT line_id, tag, arg_max(val, pos) AS val FROM acc GROUP BY line_id, tag
), per_line AS (
    SELECT line_id,
           map_from_entries(list(struct_pack(k := tag, v := val) ORDER BY tag)) AS fields,
           string_agg(tag || '=' || val, ', ' ORDER BY tag) AS body
    FROM last GROUP BY line_id
)
SELECT l.line_id, l.file,
       CAST(try_strptime(regexp_extract(l.file, '([0-9]{8})\.log$', 1), '%Y%m%d') AS DATE) AS trade_date,
       m.fields['35'] AS msg_type,
       CASE WHEN regexp_full_match(m.fields['34'], '[+-]?[0-9]+') THEN TRY_CAST(m.fields['34'] AS BIGINT) END AS seq_num,
       CASE WHEN regexp_full_match(m.fields['52'], '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN timezone('UTC', try_strptime(substr(m.fields['52'], 1, 17), '%Y%m%d-%H:%M:%S')
                 + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(m.fields['52'], '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END AS sending_time,
       m.fields
FROM fix_lines l LEFT JOIN (
    SELECT line_id, fields FROM per_line
) p USING (line_id)
CROSS JOIN LATERAL (SELECT coalesce(p.fields, MAP {}::MAP(VARCHAR, VARCHAR)) AS fields) m
