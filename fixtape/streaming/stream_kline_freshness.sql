-- Per candle series: latest usable fetch, latest fetch and failures since the latest usable fetch.
WITH k AS (
    SELECT symbol, bar_interval, fetched_at,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
    FROM api_responses WHERE endpoint = 'klines'
), s AS (
    SELECT symbol, bar_interval, max(fetched_at) FILTER (WHERE ok) AS last_ok_at, max(fetched_at) AS last_seen_at
    FROM k GROUP BY symbol, bar_interval
)
SELECT s.symbol, s.bar_interval, s.last_ok_at, s.last_seen_at,
       (SELECT count(*) FROM k WHERE k.symbol IS NOT DISTINCT FROM s.symbol
           AND k.bar_interval IS NOT DISTINCT FROM s.bar_interval AND NOT k.ok
           AND (s.last_ok_at IS NULL OR k.fetched_at > s.last_ok_at)) AS failures_since_ok
FROM s
