-- uses previous state
SELECT * FROM prev_ledger WHERE strftime(transaction_at, '%Y-%m') <> '2025-03'
UNION ALL
SELECT * FROM ledger WHERE strftime(transaction_at, '%Y-%m') = '2025-03'
