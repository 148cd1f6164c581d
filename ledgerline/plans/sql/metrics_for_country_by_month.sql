, us AS (SELECT merchant_id FROM stg_mer WHERE country = 'US'),
keys AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS m FROM fct_txn WHERE merchant_id IN (SELECT merchant_id FROM us)
    UNION SELECT CAST(date_trunc('month', transaction_at) AS DATE) FROM ledger WHERE merchant_id IN (SELECT merchant_id FROM us)
    UNION SELECT CAST(date_trunc('month', opened_at) AS DATE) FROM fct_dsp WHERE merchant_id IN (SELECT merchant_id FROM us)
),
t AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS m,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS gmv,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'refund') AS refunds_usd,
           sum(1) FILTER (WHERE transaction_type = 'charge') AS charge_count
    FROM fct_txn WHERE merchant_id IN (SELECT merchant_id FROM us) GROUP BY ALL
),
l AS (SELECT CAST(date_trunc('month', transaction_at) AS DATE) AS m, sum(bad_debt_writeoff_usd) AS bad FROM ledger WHERE merchant_id IN (SELECT merchant_id FROM us) GROUP BY ALL),
d AS (SELECT CAST(date_trunc('month', opened_at) AS DATE) AS m, count(*) AS dispute_count FROM fct_dsp WHERE merchant_id IN (SELECT merchant_id FROM us) GROUP BY ALL)
SELECT k.m AS metric_time__month, t.gmv::DECIMAL(24,8) AS gmv,
       (t.gmv + coalesce(t.refunds_usd, 0) - coalesce(l.bad, 0))::DECIMAL(24,8) AS net_revenue,
       CASE WHEN t.charge_count <> 0 THEN coalesce(d.dispute_count, 0)::DOUBLE / t.charge_count END AS chargeback_rate
FROM keys k LEFT JOIN t ON t.m = k.m LEFT JOIN l ON l.m = k.m LEFT JOIN d ON d.m = k.m
