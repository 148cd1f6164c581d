, cat AS (SELECT DISTINCT transaction_id, revenue_category FROM ledger),
facts AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS m, merchant_id, transaction_id,
           CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN gross_amount_usd END AS gmv,
           CASE WHEN transaction_type = 'refund' THEN gross_amount_usd END AS refunds,
           CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN fee_amount_usd END AS cost,
           CASE WHEN transaction_type = 'charge' THEN 1 END AS charges, NULL AS bad_debt, NULL AS disputes
    FROM fct_txn
    UNION ALL SELECT CAST(date_trunc('month', transaction_at) AS DATE), merchant_id, transaction_id, NULL, NULL, NULL, NULL, bad_debt_writeoff_usd, NULL FROM ledger
    UNION ALL SELECT CAST(date_trunc('month', opened_at) AS DATE), merchant_id, transaction_id, NULL, NULL, NULL, NULL, NULL, 1 FROM fct_dsp
)
SELECT m AS metric_time__month, merchant_id AS merchant, revenue_category AS transaction__revenue_category, sum(gmv)::DECIMAL(24,8) AS gmv,
       sum(refunds)::DECIMAL(24,8) AS refunds_usd, sum(cost)::DECIMAL(24,8) AS processor_cost_usd, CAST(sum(charges) AS BIGINT) AS charge_count,
       sum(bad_debt)::DECIMAL(24,8) AS bad_debt_writeoff_usd, CAST(sum(disputes) AS BIGINT) AS dispute_count
FROM facts JOIN cat USING (transaction_id)
GROUP BY ALL ORDER BY metric_time__month
