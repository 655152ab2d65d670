-- Every bus record as a parsed message row (null value gives null fields).
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", "key", value, try(decode(value)) IS NOT NULL AS ok8,
           coalesce(try(decode(value)), replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x01', chr(1))) AS text
    FROM feed_records
), tok AS (
    SELECT topic, "partition", "offset",
           unnest(string_split(text, chr(1))) AS token,
           unnest(range(len(string_split(text, chr(1))))) AS pos
    FROM rec WHERE text IS NOT NULL
), acc AS (
    SELECT topic, "partition", "offset", pos, split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS val
    FROM tok WHERE regexp_full_match(token, '[^=]*=[^=]+=*')
), last AS (
    SELECT topic, "partition", "offset", tag, arg_max(val, pos) AS val FROM acc GROUP BY topic, "partition", "offset", tag
), maps AS (
    SELECT topic, "partition", "offset", map_from_entries(list(struct_pack(k := tag, v := val) ORDER BY tag)) AS fields
    FROM last GROUP BY topic, "partition", "offset"
), joined AS (
    SELECT r.topic, r."partition", r."offset", r."timestamp", try(decode(r."key")) AS "key",
           r.value IS NOT NULL AND r.ok8 AS valid_utf8,
           CASE WHEN r.value IS NOT NULL THEN coalesce(m.fields, MAP {}::MAP(VARCHAR, VARCHAR)) END AS fields
    FROM rec r LEFT JOIN maps m USING (topic, "partition", "offset")
)
SELECT topic, "partition", "offset", "timestamp", "key", valid_utf8, fields['35'] AS msg_type,
       CASE WHEN regexp_full_match(fields['34'], '[+-]?[0-9]+') THEN TRY_CAST(fields['34'] AS BIGINT) END AS seq_num,
       fields
FROM joined
