SELECT d.dispute_id, d.transaction_id, d.dispute_amount, t.gross_amount_usd AS transaction_gross_amount
FROM fct_dsp d JOIN fct_txn t ON t.transaction_id = d.transaction_id
WHERE d.dispute_amount > abs(t.gross_amount_usd) + 0.01
