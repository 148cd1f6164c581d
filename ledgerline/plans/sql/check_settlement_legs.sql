SELECT transaction_id, count(*)::BIGINT AS legs, sum(settled_amount_cents)::BIGINT AS total_settled_cents,
       count(DISTINCT settlement_currency)::BIGINT AS currencies
FROM stg_stl GROUP BY transaction_id HAVING count(*) >= 2
