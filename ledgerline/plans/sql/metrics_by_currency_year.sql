SELECT txn_currency, CAST(date_trunc('year', created_at) AS DATE) AS metric_time__year,
       (sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed'))::DECIMAL(24,8) AS gmv,
       (sum(gross_amount_usd) FILTER (WHERE transaction_type = 'refund'))::DECIMAL(24,8) AS refunds_usd,
       (sum(fee_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed'))::DECIMAL(24,8) AS processor_cost_usd,
       (sum(1) FILTER (WHERE transaction_type = 'charge'))::BIGINT AS charge_count
FROM fct_txn GROUP BY ALL
