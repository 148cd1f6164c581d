, cat AS (SELECT merchant_id, category FROM stg_mer),
ft AS (SELECT c.category, CAST(date_trunc('quarter', created_at) AS DATE) AS q, f.* FROM fct_txn f LEFT JOIN cat c USING (merchant_id)),
fl AS (SELECT c.category, CAST(date_trunc('quarter', transaction_at) AS DATE) AS q, f.* FROM ledger f LEFT JOIN cat c USING (merchant_id)),
fd AS (SELECT c.category, CAST(date_trunc('quarter', opened_at) AS DATE) AS q, f.* FROM fct_dsp f LEFT JOIN cat c USING (merchant_id)),
keys AS (SELECT category, q FROM ft UNION SELECT category, q FROM fl UNION SELECT category, q FROM fd),
t AS (
    SELECT category, q,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS gmv,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'refund') AS refunds_usd,
           sum(fee_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS cost,
           sum(1) FILTER (WHERE transaction_type = 'charge') AS charges
    FROM ft GROUP BY ALL
),
l AS (SELECT category, q, sum(bad_debt_writeoff_usd) AS bad FROM fl GROUP BY ALL),
d AS (SELECT category, q, count(*) AS n FROM fd GROUP BY ALL)
SELECT k.category AS merchant__category, k.q AS metric_time__quarter, t.gmv::DECIMAL(24,8) AS gmv,
       (t.gmv + coalesce(t.refunds_usd, 0) - coalesce(l.bad, 0))::DECIMAL(24,8) AS net_revenue,
       CASE WHEN t.gmv <> 0 THEN t.cost::DOUBLE / t.gmv::DOUBLE END AS take_rate,
       CASE WHEN t.charges <> 0 THEN coalesce(d.n, 0)::DOUBLE / t.charges END AS chargeback_rate
FROM keys k
LEFT JOIN t ON t.category IS NOT DISTINCT FROM k.category AND t.q = k.q
LEFT JOIN l ON l.category IS NOT DISTINCT FROM k.category AND l.q = k.q
LEFT JOIN d ON d.category IS NOT DISTINCT FROM k.category AND d.q = k.q
