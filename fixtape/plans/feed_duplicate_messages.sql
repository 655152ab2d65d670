-- FIX messages seen in more than one bus record, identified by topic, sender, sequence and sending time.
WITH rec AS (
    SELECT topic, "partition", "offset", value, decode(value) AS text FROM feed_records
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
), tok AS (
    SELECT topic, "partition", "offset", value,
           unnest(string_split(text, chr(1))) AS token,
           unnest(range(len(string_split(text, chr(1))))) AS pos
    FROM rec
), acc AS (
    SELECT topic, "partition", "offset", value, pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), ident AS (
    SELECT topic, "partition", "offset", value,
           arg_max(val, pos) FILTER (WHERE tag = '49') AS sender,
           arg_max(val, pos) FILTER (WHERE tag = '34') AS seq_num,
           arg_max(val, pos) FILTER (WHERE tag = '52') AS sending_time
    FROM acc GROUP BY topic, "partition", "offset", value
)
SELECT topic, sender, seq_num, sending_time, count(*) AS copies, count(DISTINCT value) = 1 AS identical,
       arg_min("partition", struct_pack(p := "partition", o := "offset")) AS "partition",
       arg_min("offset", struct_pack(p := "partition", o := "offset")) AS first_offset
FROM ident
WHERE sender IS NOT NULL AND seq_num IS NOT NULL AND sending_time IS NOT NULL
GROUP BY topic, sender, seq_num, sending_time
HAVING count(*) > 1
