-- Per bus partition: offsets, holes, null and invalid payloads, retried records and time range.
WITH per AS (
    SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
           count(DISTINCT "offset") AS distinct_offsets,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM feed_records GROUP BY topic, "partition"
), groups AS (
    SELECT topic, "partition", count(*) - 1 AS extra FROM feed_records GROUP BY topic, "partition", "key", value
), retried AS (
    SELECT topic, "partition", sum(extra) AS retried FROM groups GROUP BY topic, "partition"
)
SELECT p.topic, p."partition", p.records, p.min_offset, p.max_offset,
       p.max_offset - p.min_offset + 1 - p.distinct_offsets AS holes, p.null_values, p.invalid_utf8,
       CAST(coalesce(r.retried, 0) AS BIGINT) AS retried, p.first_ts, p.last_ts
FROM per p LEFT JOIN retried r USING (topic, "partition")
