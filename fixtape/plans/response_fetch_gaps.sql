-- Stretches of more than two hours between usable fetches of each requested series.
WITH ok AS (
    SELECT endpoint, symbol, bar_interval, fetched_at, response_id FROM api_responses
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN NOT (json_type(body) = 'OBJECT' AND json_exists(body, '$.code'))
                                ELSE false END
), pairs AS (
    SELECT endpoint, symbol, bar_interval,
           lag(fetched_at) OVER (PARTITION BY endpoint, symbol, bar_interval ORDER BY fetched_at, response_id) AS gap_start,
           fetched_at AS gap_end
    FROM ok
)
SELECT endpoint, symbol, bar_interval, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 7200
