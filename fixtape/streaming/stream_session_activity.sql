-- Activity sessions per symbol key: records closer than five minutes apart form one session.
WITH r AS (
    SELECT decode("key") AS symbol, "timestamp" AS t FROM feed_records
    WHERE topic = 'md.fix.incremental' AND "key" IS NOT NULL
), marked AS (
    SELECT symbol, t, CASE WHEN lag(t) OVER (PARTITION BY symbol ORDER BY t) IS NULL
                             OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY symbol ORDER BY t)) >= 300000000
                           THEN 1 ELSE 0 END AS new_session
    FROM r
), numbered AS (
    SELECT symbol, t, sum(new_session) OVER (PARTITION BY symbol ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT symbol, min(t) AS session_start, max(t) + INTERVAL 5 MINUTE AS session_end, count(*) AS records
FROM numbered GROUP BY symbol, sid
