SELECT CAST(date_trunc('month', transaction_at) AS DATE) AS period_month, revenue_category, count(*)::BIGINT AS entries,
       sum(transaction_amount_usd)::DECIMAL(24,8) AS transaction_amount_usd, sum(settled_amount_usd)::DECIMAL(24,8) AS settled_amount_usd,
       sum(fx_gain_loss_usd)::DECIMAL(24,2) AS fx_gain_loss_usd, sum(bad_debt_writeoff_usd)::DECIMAL(24,8) AS bad_debt_writeoff_usd
FROM ledger GROUP BY ALL
