-- Lines containing the default needle, parsed and rendered as sorted {tag=value, ...} text.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines WHERE contains(value, '55=NEDUEUR')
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
SELECT l.line_id, l.file, '{' || coalesce(p.body, '') || '}' AS message
FROM fix_lines l LEFT JOIN per_line p USING (line_id)
WHERE contains(l.value, '55=NEDUEUR')
