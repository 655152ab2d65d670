-- Silent periods longer than 60 seconds between consecutive distinct sending times of a file.
WITH tok AS (
    SELECT line_id, file,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, file, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), per AS (
    SELECT line_id, file,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS time_text,
           arg_max(val, pos) FILTER (WHERE tag = '43') AS pd
    FROM acc GROUP BY line_id, file
), times AS (
    SELECT DISTINCT file,
           timezone('UTC', try_strptime(substr(time_text, 1, 17), '%Y%m%d-%H:%M:%S')
               + to_microseconds(coalesce(TRY_CAST(rpad(nullif(regexp_extract(time_text, '\.([0-9]+)$', 1), ''), 6, '0') AS BIGINT), 0))) AS t
    FROM per
    WHERE regexp_full_match(time_text, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND coalesce(pd, '') <> 'Y'
), pairs AS (
    SELECT file, lag(t) OVER (PARTITION BY file ORDER BY t) AS gap_start, t AS gap_end FROM times WHERE t IS NOT NULL
)
SELECT file, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 60
