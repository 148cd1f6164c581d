, keys AS (
    SELECT merchant_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM fct_txn
    UNION SELECT merchant_id, CAST(date_trunc('month', transaction_at) AS DATE) FROM ledger
    UNION SELECT merchant_id, CAST(date_trunc('month', opened_at) AS DATE) FROM fct_dsp
),
t AS (
    SELECT merchant_id, CAST(date_trunc('month', created_at) AS DATE) AS m,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS gmv,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'refund') AS refunds_usd,
           sum(fee_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS processor_cost_usd,
           sum(1) FILTER (WHERE transaction_type = 'charge') AS charge_count
    FROM fct_txn GROUP BY ALL
),
l AS (SELECT merchant_id, CAST(date_trunc('month', transaction_at) AS DATE) AS m, sum(bad_debt_writeoff_usd) AS bad_debt_writeoff_usd FROM ledger GROUP BY ALL),
d AS (SELECT merchant_id, CAST(date_trunc('month', opened_at) AS DATE) AS m, count(dispute_id) AS dispute_count FROM fct_dsp GROUP BY ALL),
j AS (
    SELECT k.merchant_id, k.m, t.gmv, t.refunds_usd, t.processor_cost_usd, t.charge_count, l.bad_debt_writeoff_usd, d.dispute_count,
           t.gmv + coalesce(t.refunds_usd, 0) - coalesce(l.bad_debt_writeoff_usd, 0) AS net_revenue
    FROM keys k
    LEFT JOIN t ON t.merchant_id IS NOT DISTINCT FROM k.merchant_id AND t.m = k.m
    LEFT JOIN l ON l.merchant_id IS NOT DISTINCT FROM k.merchant_id AND l.m = k.m
    LEFT JOIN d ON d.merchant_id IS NOT DISTINCT FROM k.merchant_id AND d.m = k.m
)
SELECT merchant_id, m AS metric_time__month, gmv::DECIMAL(24,8) AS gmv, refunds_usd::DECIMAL(24,8) AS refunds_usd,
       processor_cost_usd::DECIMAL(24,8) AS processor_cost_usd, CAST(charge_count AS BIGINT) AS charge_count,
       bad_debt_writeoff_usd::DECIMAL(24,8) AS bad_debt_writeoff_usd, CAST(dispute_count AS BIGINT) AS dispute_count,
       net_revenue::DECIMAL(24,8) AS net_revenue,
       (net_revenue - coalesce(processor_cost_usd, 0))::DECIMAL(24,8) AS gross_profit_usd,
       CASE WHEN gmv <> 0 THEN processor_cost_usd::DOUBLE / gmv::DOUBLE END AS take_rate,
       CASE WHEN net_revenue <> 0 THEN (net_revenue - coalesce(processor_cost_usd, 0))::DOUBLE / net_revenue::DOUBLE END AS contribution_margin_pct,
       CASE WHEN charge_count <> 0 THEN coalesce(dispute_count, 0)::DOUBLE / charge_count END AS chargeback_rate
FROM j
