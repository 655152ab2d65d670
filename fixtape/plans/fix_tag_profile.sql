-- Per tag: accepted occurrences, lines holding it, distinct values, longest value.
WITH tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
)
SELECT tag, count(*) AS occurrences, count(DISTINCT line_id) AS lines,
       count(DISTINCT val) AS distinct_values, CAST(max(length(val)) AS INTEGER) AS max_value_length
FROM acc GROUP BY tag
