, tot AS (SELECT period_month, sum(gmv) AS total FROM m_txn GROUP BY period_month),
rk AS (
    SELECT period_month, merchant_id, gmv,
           row_number() OVER (PARTITION BY period_month ORDER BY gmv DESC NULLS LAST, merchant_id) AS r
    FROM m_txn WHERE merchant_id IS NOT NULL
)
SELECT rk.period_month, CAST(rk.r AS INTEGER) AS gmv_rank, rk.merchant_id, rk.gmv,
       CASE WHEN t.total > 0 THEN (sign(rk.gmv) * ((2 * abs(CAST(rk.gmv * 100000000 AS HUGEINT)) * 1000000 + CAST(t.total * 100000000 AS HUGEINT)) // (2 * CAST(t.total * 100000000 AS HUGEINT))) * 0.000001) END::DECIMAL(12,6) AS gmv_share
FROM rk JOIN tot t ON t.period_month = rk.period_month
WHERE rk.r <= 10
