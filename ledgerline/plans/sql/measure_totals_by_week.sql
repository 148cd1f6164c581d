, keys AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS w FROM fct_txn
    UNION SELECT CAST(date_trunc('week', transaction_at) AS DATE) FROM ledger
    UNION SELECT CAST(date_trunc('week', opened_at) AS DATE) FROM fct_dsp
),
t AS (SELECT CAST(date_trunc('week', created_at) AS DATE) AS w, sum(net_amount_usd) AS v FROM fct_txn GROUP BY ALL),
l AS (SELECT CAST(date_trunc('week', transaction_at) AS DATE) AS w, sum(fx_gain_loss_usd) AS v FROM ledger GROUP BY ALL),
d AS (SELECT CAST(date_trunc('week', opened_at) AS DATE) AS w, sum(dispute_amount) AS v FROM fct_dsp GROUP BY ALL)
SELECT k.w AS metric_time__week, t.v::DECIMAL(24,8) AS net_amount_usd, l.v::DECIMAL(24,2) AS fx_gain_loss_usd,
       d.v::DECIMAL(24,2) AS dispute_amount_usd
FROM keys k LEFT JOIN t ON t.w = k.w LEFT JOIN l ON l.w = k.w LEFT JOIN d ON d.w = k.w
