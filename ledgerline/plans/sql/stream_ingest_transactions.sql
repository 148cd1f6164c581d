SELECT transaction_id, merchant_id, processor_id, transaction_type, gross_amount_cents, currency, fee_amount_cents, net_amount_cents, status, created_at, loaded_at FROM stg_txn
