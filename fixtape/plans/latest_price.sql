-- Price, time and sequence of every symbol's last trade by (ts, seq).
SELECT symbol, ts, seq, price FROM (
    SELECT symbol, ts, seq, price, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) AS rn
    FROM trade_ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
) WHERE rn = 1
