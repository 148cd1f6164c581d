, facts AS (
    SELECT merchant_id, CAST(date_trunc('month', created_at) AS DATE) AS m,
           CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN gross_amount_usd END AS gmv,
           CASE WHEN transaction_type = 'refund' THEN gross_amount_usd END AS refunds,
           CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN fee_amount_usd END AS cost,
           CASE WHEN transaction_type = 'charge' THEN 1 END AS charges, NULL AS bad_debt, NULL AS disputes
    FROM fct_txn
    UNION ALL SELECT merchant_id, CAST(date_trunc('month', transaction_at) AS DATE), NULL, NULL, NULL, NULL, bad_debt_writeoff_usd, NULL FROM ledger
    UNION ALL SELECT merchant_id, CAST(date_trunc('month', opened_at) AS DATE), NULL, NULL, NULL, NULL, NULL, 1 FROM fct_dsp
),
sums AS (
    SELECT merchant_id, m, sum(gmv) AS gmv, sum(refunds) AS refunds, sum(bad_debt) AS bad_debt, sum(cost) AS cost, sum(charges) AS charges, sum(disputes) AS disputes
    FROM facts GROUP BY ALL
),
named AS (
    SELECT *, gmv + coalesce(refunds, 0) - coalesce(bad_debt, 0) AS net, gmv + coalesce(refunds, 0) - coalesce(bad_debt, 0) - coalesce(cost, 0) AS profit FROM sums
),
figures AS (
    SELECT merchant_id, period_month, unnest(['gmv', 'refunds_usd', 'bad_debt_writeoff_usd', 'processor_cost_usd', 'charge_count', 'disputed_transaction_count', 'net_revenue_usd', 'gross_profit_usd']) AS measure,
           unnest([gmv, refunds_usd, bad_debt_writeoff_usd, processor_cost_usd, charge_count, disputed_transaction_count, net_revenue_usd, gross_profit_usd]::DECIMAL(24,8)[]) AS mart_value, NULL::DECIMAL(24,8) AS metric_value
    FROM revenue
    UNION ALL
    SELECT merchant_id, m, unnest(['gmv', 'refunds_usd', 'bad_debt_writeoff_usd', 'processor_cost_usd', 'charge_count', 'disputed_transaction_count', 'net_revenue_usd', 'gross_profit_usd']),
           NULL, unnest([gmv, refunds, bad_debt, cost, charges, disputes, net, profit]::DECIMAL(24,8)[])
    FROM named
)
SELECT merchant_id, period_month, measure, max(mart_value)::DECIMAL(24,8) AS mart_value, max(metric_value)::DECIMAL(24,8) AS metric_value
FROM figures GROUP BY ALL
HAVING abs(coalesce(max(mart_value), 0) - coalesce(max(metric_value), 0)) > 0.01
