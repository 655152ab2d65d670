-- Best bid and ask of each symbol after every valid book update, replayed in (ts, seq) order.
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
)
SELECT v.seq, v.symbol, v.ts, b.best_bid, b.bid_qty, b.best_ask, b.ask_qty,
       CAST(b.best_ask - b.best_bid AS DECIMAL(19,8)) AS spread
FROM v JOIN best b ON b.useq = v.seq
