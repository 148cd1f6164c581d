, eur AS (SELECT rate_date, usd_rate FROM stg_fx WHERE currency = 'EUR'),
j AS (
    SELECT l.transaction_id, l.transaction_at, l.settled_at, l.transaction_amount_usd, l.settled_amount_usd,
           CAST(l.transaction_amount_usd * 100000000 AS HUGEINT) AS tn, CAST(t.usd_rate * 1000000 AS HUGEINT) AS td,
           CAST(l.settled_amount_usd * 100000000 AS HUGEINT) AS sn, CAST(s.usd_rate * 1000000 AS HUGEINT) AS sd
    FROM ledger l
    LEFT JOIN eur t ON t.rate_date = CAST(l.transaction_at AS DATE)
    LEFT JOIN eur s ON s.rate_date = CAST(l.settled_at AS DATE)
)
SELECT transaction_id, transaction_at, settled_at, transaction_amount_usd,
       (sign(tn) * ((2 * abs(tn) * 1000000 + td) // (2 * td)))::DECIMAL(38,0)::DECIMAL(38,8) * 0.00000001 ::DECIMAL(24,8) AS transaction_amount_rc,
       settled_amount_usd,
       (sign(sn) * ((2 * abs(sn) * 1000000 + sd) // (2 * sd)))::DECIMAL(38,0)::DECIMAL(38,8) * 0.00000001 ::DECIMAL(24,8) AS settled_amount_rc
FROM j
