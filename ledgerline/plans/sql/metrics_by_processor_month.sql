, keys AS (
    SELECT processor_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM fct_txn
    UNION SELECT processor_id, CAST(date_trunc('month', opened_at) AS DATE) FROM fct_dsp
),
t AS (
    SELECT processor_id, CAST(date_trunc('month', created_at) AS DATE) AS m,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS gmv,
           sum(fee_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS cost,
           sum(1) FILTER (WHERE transaction_type = 'charge') AS charges
    FROM fct_txn GROUP BY ALL
),
x AS (SELECT processor_id, CAST(date_trunc('month', opened_at) AS DATE) AS m, count(*) AS n FROM fct_dsp GROUP BY ALL)
SELECT k.processor_id, k.m AS metric_time__month, t.gmv::DECIMAL(24,8) AS gmv, t.cost::DECIMAL(24,8) AS processor_cost_usd,
       CASE WHEN t.gmv <> 0 THEN t.cost::DOUBLE / t.gmv::DOUBLE END AS take_rate, x.n::BIGINT AS dispute_count,
       CASE WHEN t.charges <> 0 THEN coalesce(x.n, 0)::DOUBLE / t.charges END AS chargeback_rate
FROM keys k
LEFT JOIN t ON t.processor_id IS NOT DISTINCT FROM k.processor_id AND t.m = k.m
LEFT JOIN x ON x.processor_id IS NOT DISTINCT FROM k.processor_id AND x.m = k.m
