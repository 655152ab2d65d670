-- Gaps, resets and backward steps of tag 34 between consecutive first-copy lines of a file.
WITH firsts AS (
    SELECT line_id, file, value FROM (
        SELECT *, min(line_id) OVER (PARTITION BY file, value) AS first_id FROM fix_lines
    ) WHERE line_id = first_id
), tok AS (
    SELECT line_id, file,
           unnest(string_split(value, chr(1))) AS token,
           unnest(range(len(string_split(value, chr(1))))) AS pos
    FROM firsts
), acc AS (
    SELECT line_id, file, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), per AS (
    SELECT line_id, file,
           arg_max(val, pos) FILTER (WHERE tag = '34') AS seq_text,
           arg_max(val, pos) FILTER (WHERE tag = '43') AS pd
    FROM acc GROUP BY line_id, file
), seqs AS (
    SELECT line_id, file, TRY_CAST(seq_text AS BIGINT) AS seq_num
    FROM per
    WHERE regexp_full_match(seq_text, '[+-]?[0-9]+') AND TRY_CAST(seq_text AS BIGINT) IS NOT NULL
      AND coalesce(pd, '') <> 'Y'
), pairs AS (
    SELECT file, line_id, lag(seq_num) OVER (PARTITION BY file ORDER BY line_id) AS prev_seq, seq_num FROM seqs
), kinds AS (
    SELECT *, CASE WHEN seq_num > prev_seq + 1 THEN 'gap'
                   WHEN seq_num = 1 AND prev_seq >= 1 THEN 'reset'
                   WHEN seq_num > 1 AND seq_num <= prev_seq THEN 'repeat_or_back' END AS kind
    FROM pairs WHERE prev_seq IS NOT NULL
)
SELECT file, line_id, prev_seq, seq_num, kind,
       CAST(CASE WHEN kind = 'gap' THEN seq_num - prev_seq - 1 ELSE 0 END AS BIGINT) AS missing
FROM kinds WHERE kind IS NOT NULL
