-- Accepted FIX fields, one row per field: SOH split, Java split("=") acceptance.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
FROM tok
WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
