SELECT t.merchant_id, count(*)::BIGINT AS open_disputes, sum(d.amount_cents)::BIGINT AS open_amount_cents
FROM stg_dsp d JOIN stg_txn t ON t.transaction_id = d.transaction_id
WHERE d.status = 'open'
GROUP BY t.merchant_id
