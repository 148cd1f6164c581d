-- uses previous state
, b AS (
    SELECT transaction_id, any_value(transaction_at) AS at, any_value(revenue_category) AS category, coalesce(sum(transaction_amount_usd), 0) AS amount
    FROM prev_ledger GROUP BY transaction_id
),
a AS (
    SELECT transaction_id, any_value(transaction_at) AS at, any_value(revenue_category) AS category, coalesce(sum(transaction_amount_usd), 0) AS amount
    FROM ledger GROUP BY transaction_id
)
SELECT CAST(date_trunc('month', coalesce(a.at, b.at)) AS DATE) AS period_month, b.category AS category_before, a.category AS category_after,
       count(*) AS transactions, sum(coalesce(b.amount, 0))::DECIMAL(24,8) AS amount_before_usd,
       sum(coalesce(a.amount, 0))::DECIMAL(24,8) AS amount_after_usd,
       (sum(coalesce(a.amount, 0)) - sum(coalesce(b.amount, 0)))::DECIMAL(24,8) AS change_usd
FROM b FULL JOIN a ON a.transaction_id = b.transaction_id
WHERE coalesce(a.at, b.at) < TIMESTAMP '2025-07-01'
GROUP BY ALL
