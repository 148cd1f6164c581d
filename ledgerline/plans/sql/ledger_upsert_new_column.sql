-- uses previous state
, marks AS (
    SELECT coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS dm,
           coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS am
    FROM prev_ledger
),
changed AS (
    SELECT transaction_id FROM settled, marks WHERE coalesce(settled_at, created_at) > am
    UNION SELECT transaction_id FROM enriched, marks WHERE coalesce(resolved_at, opened_at) > dm
)
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS payout_id) FROM prev_ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM changed)
UNION ALL
SELECT * FROM ledger WHERE transaction_id IN (SELECT transaction_id FROM changed)
