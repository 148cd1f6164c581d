-- uses previous state
, marks AS (
    SELECT coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS dm,
           coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS am
    FROM prev_ledger
),
act AS (SELECT DISTINCT transaction_id FROM settled, marks WHERE coalesce(settled_at, created_at) > am),
dsp AS (SELECT DISTINCT transaction_id FROM enriched, marks WHERE coalesce(resolved_at, opened_at) > dm)
SELECT transaction_id, CASE WHEN transaction_id IN (SELECT transaction_id FROM act) THEN 'activity' ELSE 'dispute' END AS reason
FROM (SELECT transaction_id FROM act UNION SELECT transaction_id FROM dsp)
