, keys AS (
    SELECT CAST(created_at AS DATE) AS d FROM fct_txn
    UNION SELECT CAST(transaction_at AS DATE) FROM ledger
    UNION SELECT CAST(opened_at AS DATE) FROM fct_dsp
),
t AS (
    SELECT CAST(created_at AS DATE) AS d,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS gmv,
           sum(gross_amount_usd) FILTER (WHERE transaction_type = 'refund') AS refunds_usd,
           sum(fee_amount_usd) FILTER (WHERE transaction_type = 'charge' AND transaction_status <> 'failed') AS cost,
           sum(1) FILTER (WHERE transaction_type = 'charge') AS charges
    FROM fct_txn GROUP BY ALL
),
l AS (SELECT CAST(transaction_at AS DATE) AS d, sum(bad_debt_writeoff_usd) AS bad FROM ledger GROUP BY ALL),
x AS (SELECT CAST(opened_at AS DATE) AS d, count(*) AS n FROM fct_dsp GROUP BY ALL)
SELECT k.d AS metric_time__day, t.gmv::DECIMAL(24,8) AS gmv, t.refunds_usd::DECIMAL(24,8) AS refunds_usd,
       t.cost::DECIMAL(24,8) AS processor_cost_usd, t.charges::BIGINT AS charge_count, x.n::BIGINT AS dispute_count,
       (t.gmv + coalesce(t.refunds_usd, 0) - coalesce(l.bad, 0))::DECIMAL(24,8) AS net_revenue
FROM keys k LEFT JOIN t ON t.d = k.d LEFT JOIN l ON l.d = k.d LEFT JOIN x ON x.d = k.d
