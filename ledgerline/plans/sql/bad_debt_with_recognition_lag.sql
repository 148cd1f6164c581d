SELECT merchant_id, CAST(date_trunc('month', CAST(dispute_resolved_at AS DATE)) AS DATE) AS recognition_month,
       count(*)::BIGINT AS writeoff_entries, sum(bad_debt_writeoff_usd)::DECIMAL(24,8) AS bad_debt_recognized_usd
FROM ledger
WHERE revenue_category = 'bad_debt_writeoff' AND dispute_resolved_at IS NOT NULL
  AND CAST(dispute_resolved_at AS DATE) <= DATE '2025-12-31'
GROUP BY ALL
