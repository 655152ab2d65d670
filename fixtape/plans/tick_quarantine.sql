-- Every distinct trade with the first failing check, or none when usable.
WITH t AS (SELECT DISTINCT * FROM trade_ticks), r AS (
    SELECT seq, symbol,
           CASE WHEN ts IS NULL THEN 'null_ts' WHEN symbol IS NULL THEN 'null_symbol'
                WHEN price IS NULL THEN 'null_price' WHEN qty IS NULL THEN 'null_qty'
                WHEN NOT regexp_full_match(symbol, '[A-Z0-9]+') THEN 'bad_symbol'
                WHEN price <= 0 OR qty <= 0 THEN 'non_positive' END AS reason
    FROM t
)
SELECT seq, symbol, reason IS NOT NULL AS quarantined, reason FROM r
