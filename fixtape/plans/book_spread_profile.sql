-- Spread and size at the best prices per symbol and hour, weighted by the time each quote stood.
WITH v AS (
    SELECT seq, ts, symbol, side, price, qty FROM book_events
    WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
), seen AS (
    SELECT u.seq AS useq, l.side, l.price, arg_max(l.qty, struct_pack(t := l.ts, s := l.seq)) AS qty
    FROM v u JOIN v l ON l.symbol = u.symbol AND (l.ts < u.ts OR (l.ts = u.ts AND l.seq <= u.seq))
    GROUP BY u.seq, l.side, l.price
), best AS (
    SELECT useq,
           max(price) FILTER (WHERE side = 'bid' AND qty > 0) AS best_bid,
           arg_max(qty, price) FILTER (WHERE side = 'bid' AND qty > 0) AS bid_qty,
           min(price) FILTER (WHERE side = 'ask' AND qty > 0) AS best_ask,
           arg_min(qty, price) FILTER (WHERE side = 'ask' AND qty > 0) AS ask_qty
    FROM seen GROUP BY useq
), states AS (
    SELECT v.symbol, v.ts, arg_max(struct_pack(bid := b.best_bid, bid_qty := b.bid_qty, ask := b.best_ask, ask_qty := b.ask_qty), v.seq) AS q
    FROM v JOIN best b ON b.useq = v.seq WHERE v.symbol IS NOT NULL GROUP BY v.symbol, v.ts
), spans AS (
    SELECT symbol, ts, q, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS upto FROM states
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', upto), INTERVAL 1 HOUR)) AS hour_start
    FROM spans WHERE upto IS NOT NULL AND q.bid IS NOT NULL AND q.ask IS NOT NULL
), held AS (
    SELECT *, (epoch_us(least(upto, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start))) / 1e6 AS s FROM hours
)
SELECT symbol, hour_start, sum(s) AS quoted_seconds, sum(s * CAST(q.ask - q.bid AS DOUBLE)) / sum(s) AS avg_spread,
       sum(s * CAST(q.bid_qty AS DOUBLE)) / sum(s) AS avg_bid_qty, sum(s * CAST(q.ask_qty AS DOUBLE)) / sum(s) AS avg_ask_qty
FROM held WHERE s > 0 GROUP BY symbol, hour_start
