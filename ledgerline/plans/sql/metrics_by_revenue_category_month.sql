SELECT revenue_category, CAST(date_trunc('month', transaction_at) AS DATE) AS metric_time__month,
       sum(bad_debt_writeoff_usd)::DECIMAL(24,8) AS bad_debt_writeoff_usd, sum(fx_gain_loss_usd)::DECIMAL(24,2) AS fx_gain_loss_usd
FROM ledger GROUP BY ALL
