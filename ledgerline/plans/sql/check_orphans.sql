SELECT 'transaction_merchant' AS relationship, transaction_id AS child_id, merchant_id AS missing_key
FROM stg_txn WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM stg_mer WHERE merchant_id IS NOT NULL)
UNION ALL
SELECT 'transaction_processor', transaction_id, processor_id
FROM stg_txn WHERE processor_id IS NOT NULL AND processor_id NOT IN (SELECT processor_id FROM processors WHERE processor_id IS NOT NULL)
UNION ALL
SELECT 'settlement_transaction', settlement_id, transaction_id
FROM stg_stl WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM stg_txn)
UNION ALL
SELECT 'dispute_transaction', dispute_id, transaction_id
FROM stg_dsp WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM stg_txn)
