-- Lines per log file and message type (tag 35, last accepted value; null when absent).
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), typ AS (
    SELECT line_id, arg_max(val, pos) AS msg_type FROM acc WHERE tag = '35' GROUP BY line_id
)
SELECT l.file, t.msg_type, count(*) AS lines
FROM fix_lines l LEFT JOIN typ t USING (line_id)
GROUP BY l.file, t.msg_type
