, month_ends AS (SELECT CAST(last_day(m) AS DATE) AS month_end FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)),
charges AS (
    SELECT transaction_id, any_value(txn_currency) AS txn_currency, any_value(created_at) AS created_at, any_value(net_amount) AS net_amount,
           any_value(net_amount_usd) AS net_amount_usd, min(settled_at) AS settled_at
    FROM settled
    WHERE transaction_type = 'charge' AND transaction_status IN ('captured', 'disputed') AND txn_currency <> 'USD'
    GROUP BY transaction_id
),
standing AS (
    SELECT month_end, txn_currency, count(*) AS transactions, coalesce(sum(net_amount), 0)::DECIMAL(24,2) AS open_amount,
           coalesce(sum(net_amount_usd), 0)::DECIMAL(24,8) AS booked_usd
    FROM month_ends JOIN charges ON CAST(created_at AS DATE) <= month_end AND (settled_at IS NULL OR CAST(settled_at AS DATE) > month_end)
    GROUP BY ALL
),
rated AS (
    SELECT *, coalesce((SELECT max_by(usd_rate, rate_date) FROM stg_fx f WHERE f.currency = txn_currency AND f.rate_date <= month_end), 1)::DECIMAL(12,6) AS month_end_rate
    FROM standing
)
SELECT month_end, txn_currency, transactions, open_amount, booked_usd, month_end_rate, (open_amount * month_end_rate)::DECIMAL(24,8) AS revalued_usd,
       round((open_amount * month_end_rate)::DECIMAL(24,8) - booked_usd, 2)::DECIMAL(24,2) AS unrealized_fx_usd
FROM rated
