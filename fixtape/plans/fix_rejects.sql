-- Non-empty tokens the FIX parser drops, with the reason.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, token,
       CASE WHEN NOT contains(token, '=') THEN 'no_separator'
            WHEN NOT contains(rtrim(token, '='), '=') THEN 'empty_value'
            ELSE 'extra_separator' END AS reason
FROM tok
WHERE token <> '' AND NOT regexp_full_match(token, '[^=]*=[^=]+=*')
