, src AS (
    SELECT s.payout_id, round(sum((s.settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * coalesce(r.usd_rate, 1)), 2)::DECIMAL(24,2) AS v
    FROM stg_stl s LEFT JOIN stg_fx r ON r.currency = s.settlement_currency AND r.rate_date = CAST(s.settled_at AS DATE)
    GROUP BY s.payout_id
),
led AS (SELECT payout_id, round(sum(settled_amount_usd), 2)::DECIMAL(24,2) AS v FROM ledger WHERE settlement_status = 'settled' GROUP BY payout_id),
j AS (
    SELECT coalesce(src.payout_id, led.payout_id) AS payout_id, coalesce(src.v, 0)::DECIMAL(24,2) AS source_usd,
           coalesce(led.v, 0)::DECIMAL(24,2) AS ledger_usd
    FROM src FULL JOIN led ON src.payout_id IS NOT DISTINCT FROM led.payout_id
)
SELECT payout_id, source_usd, ledger_usd, (source_usd - ledger_usd)::DECIMAL(24,2) AS diff_usd,
       abs(source_usd - ledger_usd) <= 0.01 AS matched
FROM j
