-- Per symbol and UTC hour: quoted spread after every valid book update, replayed in (ts, seq) order.
WITH v AS (
    SELECT seq, ts, symbol, side, price, qty FROM book_events
    WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
), seen AS (
    SELECT u.seq AS useq, l.side, l.price, arg_max(l.qty, struct_pack(t := l.ts, s := l.seq)) AS qty
    FROM v u JOIN v l ON l.symbol = u.symbol AND (l.ts < u.ts OR (l.ts = u.ts AND l.seq <= u.seq))
    GROUP BY u.seq, l.side, l.price
), best AS (
    SELECT useq, max(price) FILTER (WHERE side = 'bid' AND qty > 0) AS best_bid,
           min(price) FILTER (WHERE side = 'ask' AND qty > 0) AS best_ask
    FROM seen GROUP BY useq
), q AS (
    SELECT v.symbol, date_trunc('hour', timezone('UTC', v.ts)) AS hour_start, b.best_bid, b.best_ask,
           b.best_bid IS NOT NULL AND b.best_ask IS NOT NULL AS both_sides,
           b.best_bid IS NOT NULL AND b.best_ask IS NOT NULL AND b.best_bid < b.best_ask AS normal
    FROM v JOIN best b ON b.useq = v.seq
)
SELECT symbol, hour_start, count(*) AS updates,
       count(*) FILTER (WHERE both_sides) AS two_sided,
       count(*) FILTER (WHERE both_sides AND NOT normal) AS crossed,
       avg(CAST(best_ask - best_bid AS DOUBLE)) FILTER (WHERE normal) AS mean_spread,
       CAST(min(best_ask - best_bid) FILTER (WHERE normal) AS DECIMAL(19,8)) AS min_spread,
       CAST(max(best_ask - best_bid) FILTER (WHERE normal) AS DECIMAL(19,8)) AS max_spread,
       avg(CAST(best_ask - best_bid AS DOUBLE) / ((CAST(best_bid AS DOUBLE) + CAST(best_ask AS DOUBLE)) / 2) * 10000)
           FILTER (WHERE normal) AS mean_spread_bps
FROM q GROUP BY symbol, hour_start
