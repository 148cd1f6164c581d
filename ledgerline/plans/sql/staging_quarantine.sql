SELECT 'payment_transactions' AS source_table, transaction_id AS record_id, loaded_at,
       CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('charge', 'refund') THEN 'bad_transaction_type' ELSE 'bad_status' END AS reason
FROM txn_landed
WHERE transaction_type IS NULL OR transaction_type NOT IN ('charge', 'refund')
   OR status IS NULL OR status NOT IN ('captured', 'refunded', 'disputed', 'failed')
UNION ALL
SELECT 'disputes', dispute_id, loaded_at, 'bad_status' FROM dsp_landed WHERE status IS NULL OR status NOT IN ('open', 'won', 'lost')
