-- Pauses of more than 60 seconds between inbound messages of a session, and sessions that
-- have been silent for longer than that when the log ends.
WITH messages AS (
    SELECT DISTINCT session, logged_at FROM session_log
    WHERE direction = 'in' AND len(list_filter(string_split(value, chr(1)),
        lambda t: regexp_full_match(t, '[^=]*=[^=]+=*') AND split_part(t, '=', 1) = '35')) > 0
), following AS (
    SELECT session, logged_at AS silent_since,
           lead(logged_at) OVER (PARTITION BY session ORDER BY logged_at) AS resumed_at
    FROM messages
)
SELECT session, silent_since, resumed_at FROM following
WHERE epoch_us(coalesce(resumed_at, (SELECT max(logged_at) FROM session_log))) - epoch_us(silent_since) > 60000000
