SELECT 'payment_transactions' AS source_table, transaction_id AS record_id, currency, CAST(created_at AS DATE) AS rate_date
FROM stg_txn t WHERE currency IS NOT NULL AND currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM stg_fx r WHERE r.currency = t.currency AND r.rate_date = CAST(t.created_at AS DATE))
UNION ALL
SELECT 'settlements', settlement_id, settlement_currency, CAST(settled_at AS DATE)
FROM stg_stl s WHERE settlement_currency IS NOT NULL AND settlement_currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM stg_fx r WHERE r.currency = s.settlement_currency AND r.rate_date = CAST(s.settled_at AS DATE))
