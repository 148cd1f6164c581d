, t AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS pm FROM fct_txn),
a AS (
    SELECT processor_id, pm,
           count(DISTINCT transaction_id) AS transactions,
           sum(CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN gross_amount_usd ELSE 0 END)::DECIMAL(24,8) AS gmv,
           sum(CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN fee_amount_usd ELSE 0 END)::DECIMAL(24,8) AS cost,
           count(DISTINCT transaction_id) FILTER (WHERE settlement_status = 'settled') AS s,
           count(DISTINCT transaction_id) FILTER (WHERE transaction_status <> 'failed') AS nf,
           avg(date_diff('day', CAST(created_at AS DATE), CAST(settled_at AS DATE))) FILTER (WHERE settlement_status = 'settled') AS apd
    FROM t GROUP BY ALL
),
c AS (SELECT DISTINCT transaction_id, pm FROM t),
d AS (SELECT f.processor_id, c.pm, count(*) AS n FROM fct_dsp f JOIN c USING (transaction_id) GROUP BY ALL)
SELECT a.processor_id, a.pm AS period_month, CAST(a.transactions AS BIGINT) AS transactions, a.gmv, a.cost AS processor_cost_usd,
       CASE WHEN a.nf > 0 THEN a.s::DOUBLE / a.nf END AS settled_share, a.apd::DOUBLE AS avg_payout_days,
       CAST(coalesce(d.n, 0) AS BIGINT) AS disputes
FROM a LEFT JOIN d ON d.processor_id = a.processor_id AND d.pm = a.pm
