-- Verbatim repeats of earlier non-empty lines of a file, and lines flagged 43=Y.
WITH firsts AS (
    SELECT *, min(line_id) OVER (PARTITION BY file, value) AS first_line_id FROM fix_lines
), tok AS (
    SELECT line_id,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM fix_lines
), acc AS (
    SELECT line_id, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), per AS (
    SELECT line_id,
           arg_max(val, pos) FILTER (WHERE tag = '34') AS seq_text,
           arg_max(val, pos) FILTER (WHERE tag = '43') AS pd
    FROM acc GROUP BY line_id
), lines AS (
    SELECT f.line_id, f.file, f.value, f.first_line_id, p.pd,
           CASE WHEN regexp_full_match(p.seq_text, '[+-]?[0-9]+') THEN TRY_CAST(p.seq_text AS BIGINT) END AS seq_num
    FROM firsts f LEFT JOIN per p USING (line_id)
)
SELECT line_id, 'copy' AS kind, file, first_line_id, seq_num FROM lines
WHERE value <> '' AND line_id > first_line_id
UNION ALL
SELECT line_id, 'poss_dup' AS kind, file, CAST(NULL AS BIGINT) AS first_line_id, seq_num FROM lines
WHERE pd = 'Y'
