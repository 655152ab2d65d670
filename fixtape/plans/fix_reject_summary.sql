-- Dropped tokens per file and reason, with the distinct lines and the first example.
WITH tok AS (
    SELECT line_id, file,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), rej AS (
    SELECT line_id, file, pos, token,
           CASE WHEN NOT contains(token, '=') THEN 'no_separator'
                WHEN NOT contains(rtrim(token, '='), '=') THEN 'empty_value'
                ELSE 'extra_separator' END AS reason
    FROM tok WHERE token <> '' AND NOT regexp_full_match(token, '[^=]*=[^=]+=*')
)
SELECT file, reason, count(*) AS tokens, count(DISTINCT line_id) AS lines,
       arg_min(token, struct_pack(l := line_id, p := pos)) AS example
FROM rej GROUP BY file, reason
