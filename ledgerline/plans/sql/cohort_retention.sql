, act AS (
    SELECT r.merchant_id, CAST(date_trunc('month', m.signup_date) AS DATE) AS cohort_month,
           CAST(12 * (year(r.period_month) - year(m.signup_date)) + month(r.period_month) - month(m.signup_date) AS INTEGER) AS msi
    FROM revenue r JOIN stg_mer m ON m.merchant_id = r.merchant_id
),
sizes AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS n FROM stg_mer GROUP BY ALL),
a AS (SELECT cohort_month, msi, count(DISTINCT merchant_id) AS k FROM act WHERE msi >= 0 GROUP BY ALL)
SELECT a.cohort_month, a.msi AS months_since_signup, a.k::BIGINT AS active_merchants, s.n::BIGINT AS cohort_size,
       (((2 * CAST(a.k AS HUGEINT) * 10000 + s.n) // (2 * s.n)) * 0.0001)::DECIMAL(10,4) AS retention
FROM a JOIN sizes s ON s.cohort_month = a.cohort_month
