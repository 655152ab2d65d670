-- Repeating-group entries opened by tag 279, with the line's header map and the entry's map.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), num AS (
    SELECT *, sum(CASE WHEN tag = '279' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY line_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS k
    FROM acc
), hdr_last AS (
    SELECT line_id, tag, arg_max(val, pos) AS val FROM num WHERE k = 0 GROUP BY line_id, tag
), hdr AS (
    SELECT line_id, map_from_entries(list(struct_pack(k := tag, v := val) ORDER BY tag)) AS header
    FROM hdr_last GROUP BY line_id
), ent_last AS (
    SELECT line_id, k, tag, arg_max(val, pos) AS val FROM num
    WHERE k > 0 AND tag IN ('279', '269', '55', '270', '271', '273') GROUP BY line_id, k, tag
), ent AS (
    SELECT line_id, k, map_from_entries(list(struct_pack(k := tag, v := val) ORDER BY tag)) AS entry
    FROM ent_last GROUP BY line_id, k
)
SELECT e.line_id, CAST(e.k AS INTEGER) AS entry_pos,
       coalesce(h.header, MAP {}::MAP(VARCHAR, VARCHAR)) AS header, e.entry
FROM ent e LEFT JOIN hdr h USING (line_id)
