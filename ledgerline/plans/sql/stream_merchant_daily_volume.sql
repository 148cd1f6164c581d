-- standalone
WITH f AS (
    SELECT * FROM (
        SELECT transaction_id, merchant_id, lower(trim(transaction_type)) AS t, gross_amount_cents AS g,
               CAST(created_at AS DATE) AS activity_date,
               row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS rn
        FROM payment_transactions
    ) WHERE rn = 1 AND t IN ('charge', 'refund')
)
SELECT merchant_id, activity_date, (count(*) FILTER (WHERE t = 'charge'))::BIGINT AS charges,
       (count(*) FILTER (WHERE t = 'refund'))::BIGINT AS refunds,
       coalesce(sum(g) FILTER (WHERE t = 'charge'), 0)::BIGINT AS charge_amount_cents,
       coalesce(sum(g) FILTER (WHERE t = 'refund'), 0)::BIGINT AS refund_amount_cents
FROM f GROUP BY ALL
