, cohorts AS (
    SELECT cohort_month, sum(n)::BIGINT AS merchants, sum(spend)::DECIMAL(24,2) AS spend_usd FROM (
        SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, 1 AS n, NULL AS spend FROM stg_mer
        UNION ALL SELECT cohort_month, 0, spend_usd FROM marketing_spend
    ) GROUP BY cohort_month
),
priced AS (
    SELECT *, CASE WHEN merchants > 0 THEN sign(spend_usd) * ((2 * abs(CAST(spend_usd * 100 AS HUGEINT)) + merchants) // (2 * merchants)) * 0.01 END::DECIMAL(24,2) AS cac_usd
    FROM cohorts
)
, life AS (
    SELECT r.merchant_id, min(CAST(date_trunc('month', m.signup_date) AS DATE)) AS cohort_month, count(DISTINCT r.period_month) AS active_months,
           max(r.period_month) AS last_active_month, sum(r.net_revenue_usd) AS lt
    FROM revenue r JOIN stg_mer m ON m.merchant_id = r.merchant_id GROUP BY r.merchant_id
)
SELECT m.merchant_id, m.merchant_name, m.category, m.status, l.cohort_month, CAST(l.active_months AS BIGINT) AS active_months,
       l.last_active_month, coalesce(l.lt, 0)::DECIMAL(24,8) AS lifetime_net_revenue_usd, p.cac_usd,
       CASE WHEN p.cac_usd > 0
            THEN sign(coalesce(l.lt, 0)) * ((2 * abs(CAST(coalesce(l.lt, 0) * 100000000 AS HUGEINT)) + CAST(p.cac_usd * 100 AS HUGEINT) * 10000) // (2 * CAST(p.cac_usd * 100 AS HUGEINT) * 10000)) * 0.01
       END::DECIMAL(24,2) AS ltv_to_cac_ratio
FROM stg_mer m LEFT JOIN life l ON l.merchant_id = m.merchant_id
LEFT JOIN priced p ON p.cohort_month = CAST(date_trunc('month', m.signup_date) AS DATE)
