-- Middle of the book 1, 60 and 300 seconds after each trade, and its move in the taker's favour.
WITH v AS (
    SELECT seq, ts, symbol, side, price, qty FROM book_events
    WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND side IN ('bid', 'ask')
), trades AS (
    SELECT DISTINCT seq, symbol, ts, price, aggressor, unnest([1, 60, 300]) AS h FROM trade_ticks
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), seen AS (
    SELECT t.seq AS tseq, t.h, l.side, l.price, arg_max(l.qty, struct_pack(t := l.ts, s := l.seq)) AS qty
    FROM trades t JOIN v l ON l.symbol = t.symbol AND l.ts <= t.ts + to_seconds(t.h)
    GROUP BY t.seq, t.h, l.side, l.price
), best AS (
    SELECT tseq, h, max(price) FILTER (WHERE side = 'bid' AND qty > 0) AS bid, min(price) FILTER (WHERE side = 'ask' AND qty > 0) AS ask
    FROM seen GROUP BY tseq, h
), q AS (
    SELECT t.*, CASE WHEN t.ts + to_seconds(t.h) <= (SELECT max(ts) FROM v)
                     THEN CAST((b.bid + b.ask) * 0.5 AS DECIMAL(19,9)) END AS mid_then
    FROM trades t LEFT JOIN best b ON b.tseq = t.seq AND b.h = t.h
)
SELECT seq, h AS horizon_seconds, symbol, ts, price, mid_then,
       CASE aggressor WHEN 'buy' THEN mid_then - price WHEN 'sell' THEN price - mid_then END AS markout
FROM q
