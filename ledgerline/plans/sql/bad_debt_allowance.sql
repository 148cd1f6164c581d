, months AS (
    SELECT period_month, CAST(date_diff('month', period_month, DATE '2025-12-01') AS INTEGER) AS age, coalesce(sum(gmv), 0) AS gmv
    FROM revenue WHERE period_month <= DATE '2025-12-01' GROUP BY ALL
),
losses AS (
    SELECT CAST(date_trunc('month', transaction_at) AS DATE) AS period_month,
           date_diff('month', transaction_at, dispute_resolved_at) AS k, sum(bad_debt_writeoff_usd) AS usd
    FROM ledger WHERE revenue_category = 'bad_debt_writeoff' AND dispute_resolved_at IS NOT NULL GROUP BY ALL
),
known AS (SELECT l.*, m.age FROM losses l JOIN months m ON m.period_month = l.period_month WHERE k <= age),
rates AS (
    SELECT k, CASE WHEN g > 0 THEN usd::DOUBLE / g::DOUBLE ELSE 0 END AS rate
    FROM (SELECT k, sum(usd) AS usd, (SELECT sum(gmv) FROM months WHERE months.age >= known.k) AS g FROM known GROUP BY k)
),
ahead AS (SELECT period_month, coalesce((SELECT sum(rate) FROM rates WHERE k > age), 0)::DOUBLE AS r FROM months)
SELECT m.period_month, m.gmv::DECIMAL(24,8) AS gmv,
       coalesce((SELECT sum(usd) FROM known WHERE known.period_month = m.period_month), 0)::DECIMAL(24,8) AS bad_debt_to_date_usd,
       a.r AS remaining_loss_rate, m.gmv::DOUBLE * a.r AS allowance_usd
FROM months m JOIN ahead a ON a.period_month = m.period_month
