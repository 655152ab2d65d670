-- One summary row per log file.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), per AS (
    SELECT line_id, count(*) AS n,
           arg_max(val, pos) FILTER (WHERE tag = '35') AS msg_type,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text,
           arg_max(val, pos) FILTER (WHERE tag = '49') AS sender
    FROM acc GROUP BY line_id
), typed AS (
    SELECT l.file, l.value, coalesce(p.n, 0) AS n, p.msg_type, p.sender,
           CASE WHEN regexp_full_match(p.time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN timezone('UTC', try_strptime(substr(p.time_text, 1, 17), '%Y%m%d-%H:%M:%S')
                     + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(p.time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) END AS t
    FROM fix_lines l LEFT JOIN per p USING (line_id)
)
SELECT file, count(*) AS lines, count(msg_type) AS messages,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE value <> '' AND n = 0) AS text_lines,
       count(*) FILTER (WHERE msg_type = '0') AS heartbeats,
       min(t) AS first_sending_time, max(t) AS last_sending_time,
       count(DISTINCT sender) AS senders
FROM typed GROUP BY file
