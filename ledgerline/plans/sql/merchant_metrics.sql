, act AS (
    SELECT r.merchant_id, CAST(date_trunc('month', m.signup_date) AS DATE) AS cohort_month, r.period_month, r.net_revenue_usd
    FROM revenue r JOIN stg_mer m ON m.merchant_id = r.merchant_id
),
life AS (
    SELECT merchant_id, min(cohort_month) AS cohort_month, count(DISTINCT period_month) AS active_months,
           max(period_month) AS last_active_month, sum(net_revenue_usd) AS lt
    FROM act GROUP BY merchant_id
)
SELECT m.merchant_id, m.merchant_name, m.category, m.status, l.cohort_month, CAST(l.active_months AS BIGINT) AS active_months,
       l.last_active_month, coalesce(l.lt, 0)::DECIMAL(24,8) AS lifetime_net_revenue_usd, 150 AS assumed_cac_usd,
       (sign(coalesce(l.lt, 0)) * ((2 * abs(CAST(coalesce(l.lt, 0) * 100000000 AS HUGEINT)) + 150 * 1000000) // (2 * 150 * 1000000)) * 0.01)::DECIMAL(24,2) AS ltv_to_cac_ratio_placeholder
FROM stg_mer m LEFT JOIN life l ON l.merchant_id = m.merchant_id
