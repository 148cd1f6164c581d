, act AS (
    SELECT r.merchant_id, CAST(date_trunc('month', m.signup_date) AS DATE) AS cohort_month, r.net_revenue_usd,
           CAST(12 * (year(r.period_month) - year(m.signup_date)) + month(r.period_month) - month(m.signup_date) AS INTEGER) AS msi
    FROM revenue r JOIN stg_mer m ON m.merchant_id = r.merchant_id
),
per AS (
    SELECT cohort_month, msi AS months_since_signup, count(DISTINCT merchant_id)::BIGINT AS active_merchants,
           sum(net_revenue_usd)::DECIMAL(24,8) AS net_revenue_usd
    FROM act WHERE msi >= 0 GROUP BY ALL
)
SELECT *, (sum(net_revenue_usd) OVER (PARTITION BY cohort_month ORDER BY months_since_signup ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(24,8) AS cumulative_net_revenue_usd
FROM per
