, lost AS (
    SELECT CAST(date_trunc('month', transaction_at) AS DATE) AS period_month, bad_debt_writeoff_usd,
           CAST(12 * (year(dispute_resolved_at) - year(transaction_at)) + month(dispute_resolved_at) - month(transaction_at) AS INTEGER) AS months_to_loss
    FROM ledger WHERE revenue_category = 'bad_debt_writeoff' AND dispute_resolved_at IS NOT NULL
),
steps AS (
    SELECT period_month, months_to_loss, count(*) AS writeoff_entries, coalesce(sum(bad_debt_writeoff_usd), 0) AS bad_debt_usd FROM lost GROUP BY ALL
),
running AS (
    SELECT *, (SELECT sum(o.bad_debt_usd) FROM steps o WHERE o.period_month = s.period_month AND o.months_to_loss <= s.months_to_loss) AS total FROM steps s
)
SELECT s.period_month, s.months_to_loss, s.writeoff_entries, s.bad_debt_usd::DECIMAL(24,8) AS bad_debt_usd, total::DECIMAL(24,8) AS cumulative_bad_debt_usd,
       g.gmv::DECIMAL(24,8) AS gmv, CASE WHEN g.gmv > 0 THEN total::DOUBLE / g.gmv::DOUBLE END AS loss_rate
FROM running s LEFT JOIN (SELECT period_month, sum(gmv) AS gmv FROM revenue GROUP BY period_month) g ON g.period_month = s.period_month
