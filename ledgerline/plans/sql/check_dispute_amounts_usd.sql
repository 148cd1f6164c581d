SELECT d.dispute_id, d.transaction_id,
       (d.dispute_amount * coalesce(r.usd_rate, 1))::DECIMAL(24,8) AS dispute_amount_usd, s.gross_amount_usd
FROM fct_dsp d JOIN settled s ON s.transaction_id = d.transaction_id
LEFT JOIN stg_fx r ON r.currency = s.txn_currency AND r.rate_date = CAST(s.created_at AS DATE)
WHERE (d.dispute_amount * coalesce(r.usd_rate, 1)) > abs(s.gross_amount_usd) + 0.01
