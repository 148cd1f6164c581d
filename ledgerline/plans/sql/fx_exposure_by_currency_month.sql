SELECT txn_currency, CAST(date_trunc('month', transaction_at) AS DATE) AS period_month, count(*)::BIGINT AS entries,
       (count(*) FILTER (WHERE settlement_status = 'settled'))::BIGINT AS settled_entries,
       sum(transaction_amount_usd)::DECIMAL(24,8) AS transaction_amount_usd, sum(fx_gain_loss_usd)::DECIMAL(24,2) AS fx_gain_loss_usd
FROM ledger GROUP BY ALL
