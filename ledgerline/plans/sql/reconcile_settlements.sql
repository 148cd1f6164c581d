, src AS (
    SELECT coalesce(round(sum((s.settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * coalesce(r.usd_rate, 1)), 2), 0)::DECIMAL(24,2) AS v
    FROM stg_stl s LEFT JOIN stg_fx r ON r.currency = s.settlement_currency AND r.rate_date = CAST(s.settled_at AS DATE)
),
led AS (SELECT coalesce(round(sum(settled_amount_usd), 2), 0)::DECIMAL(24,2) AS v FROM ledger WHERE settlement_status = 'settled')
SELECT src.v AS source_settled_usd, led.v AS ledger_settled_usd, abs(src.v - led.v)::DECIMAL(24,2) AS diff_usd,
       abs(src.v - led.v) <= 0.01 AS passed
FROM src, led
