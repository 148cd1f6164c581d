-- uses previous state
, marks AS (
    SELECT coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS dm,
           coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS am
    FROM prev_ledger
),
changed AS (
    SELECT transaction_id FROM settled, marks WHERE coalesce(settled_at, created_at) > am
    UNION SELECT transaction_id FROM enriched, marks WHERE coalesce(resolved_at, opened_at) > dm
),
r AS (
    SELECT * FROM prev_ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM changed)
    UNION ALL SELECT * FROM ledger WHERE transaction_id IN (SELECT transaction_id FROM changed)
),
rc AS (SELECT *, count(*) AS n FROM r GROUP BY ALL),
fc AS (SELECT *, count(*) AS n FROM ledger GROUP BY ALL),
diff AS (
    SELECT coalesce(rc.transaction_id, fc.transaction_id) AS transaction_id
    FROM rc FULL JOIN fc ON
        rc.transaction_id IS NOT DISTINCT FROM fc.transaction_id AND rc.merchant_id IS NOT DISTINCT FROM fc.merchant_id
        AND rc.processor_id IS NOT DISTINCT FROM fc.processor_id AND rc.transaction_type IS NOT DISTINCT FROM fc.transaction_type
        AND rc.txn_currency IS NOT DISTINCT FROM fc.txn_currency AND rc.transaction_at IS NOT DISTINCT FROM fc.transaction_at
        AND rc.settlement_status IS NOT DISTINCT FROM fc.settlement_status AND rc.settled_at IS NOT DISTINCT FROM fc.settled_at
        AND rc.payout_id IS NOT DISTINCT FROM fc.payout_id AND rc.transaction_amount_usd IS NOT DISTINCT FROM fc.transaction_amount_usd
        AND rc.settled_amount_usd IS NOT DISTINCT FROM fc.settled_amount_usd AND rc.dispute_status IS NOT DISTINCT FROM fc.dispute_status
        AND rc.dispute_resolved_at IS NOT DISTINCT FROM fc.dispute_resolved_at AND rc.revenue_category IS NOT DISTINCT FROM fc.revenue_category
        AND rc.fx_gain_loss_usd IS NOT DISTINCT FROM fc.fx_gain_loss_usd AND rc.bad_debt_writeoff_usd IS NOT DISTINCT FROM fc.bad_debt_writeoff_usd
    WHERE rc.n IS DISTINCT FROM fc.n
)
SELECT d.transaction_id,
       (SELECT count(*) FROM r WHERE r.transaction_id = d.transaction_id)::BIGINT AS in_refresh,
       (SELECT count(*) FROM ledger f WHERE f.transaction_id = d.transaction_id)::BIGINT AS in_full,
       (SELECT max(revenue_category) FROM r WHERE r.transaction_id = d.transaction_id) AS refresh_category,
       (SELECT max(revenue_category) FROM ledger f WHERE f.transaction_id = d.transaction_id) AS full_category
FROM (SELECT DISTINCT transaction_id FROM diff) d
