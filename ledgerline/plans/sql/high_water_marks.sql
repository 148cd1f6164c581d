-- uses previous state
SELECT coalesce(max(dispute_resolved_at), TIMESTAMP '1900-01-01') AS dispute_mark,
       coalesce(max(coalesce(settled_at, transaction_at)), TIMESTAMP '1900-01-01') AS activity_mark
FROM prev_ledger
