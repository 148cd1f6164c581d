, r AS (
    SELECT s.*, coalesce(x.usd_rate, 1) AS rate FROM stg_stl s
    LEFT JOIN stg_fx x ON x.currency = s.settlement_currency AND x.rate_date = CAST(s.settled_at AS DATE)
    WHERE s.payout_id IS NOT NULL
)
SELECT payout_id, count(*)::BIGINT AS legs, count(DISTINCT transaction_id)::BIGINT AS transactions,
       max(settlement_currency) AS settlement_currency,
       sum((settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2))::DECIMAL(24,2) AS total_settled,
       sum((settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * rate)::DECIMAL(24,8) AS total_settled_usd,
       min(settled_at) AS first_settled_at, max(settled_at) AS last_settled_at,
       (count(*) FILTER (WHERE transaction_id NOT IN (SELECT transaction_id FROM stg_txn)))::BIGINT AS orphan_legs
FROM r GROUP BY payout_id
