WITH
txn_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
        FROM payment_transactions
    ) WHERE rn = 1
),
txn_landed AS (
    SELECT transaction_id, merchant_id, processor_id,
           lower(trim(transaction_type)) AS transaction_type, gross_amount_cents,
           upper(trim(currency)) AS currency, fee_amount_cents,
           gross_amount_cents - fee_amount_cents AS net_amount_cents,
           lower(trim(status)) AS status, created_at, loaded_at
    FROM txn_latest
),
stg_txn AS (
    SELECT * FROM txn_landed
    WHERE transaction_type IN ('charge', 'refund')
      AND status IN ('captured', 'refunded', 'disputed', 'failed')
),
stg_stl AS (
    SELECT settlement_id, transaction_id, settled_amount_cents,
           upper(trim(settlement_currency)) AS settlement_currency, fx_rate_applied,
           settled_at, payout_id, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY settlement_id ORDER BY loaded_at DESC) AS rn FROM settlements)
    WHERE rn = 1
),
dsp_landed AS (
    SELECT dispute_id, transaction_id, nullif(lower(trim(reason)), '') AS reason,
           lower(trim(status)) AS status, amount_cents, opened_at, resolved_at, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY loaded_at DESC) AS rn FROM disputes)
    WHERE rn = 1
),
stg_dsp AS (SELECT * FROM dsp_landed WHERE status IN ('open', 'won', 'lost')),
stg_fx AS (
    SELECT currency, rate_date, usd_rate FROM (
        SELECT upper(trim(currency)) AS currency, rate_date, usd_rate,
               row_number() OVER (PARTITION BY upper(trim(currency)), rate_date
                                  ORDER BY published_at DESC, usd_rate DESC) AS rn
        FROM fx_rates
    ) WHERE rn = 1
),
stg_mer AS (
    SELECT merchant_id, merchant_name,
           CASE WHEN merchant_email IS NULL THEN NULL
                WHEN position('@' IN merchant_email) > 0
                  THEN left(merchant_email, 2) || '*****' || substr(merchant_email, position('@' IN merchant_email))
                ELSE left(merchant_email, 1) || '*****' END AS merchant_email_masked,
           category, country, signup_date, lower(trim(status)) AS status, source_last_modified
    FROM merchants
),
settled_raw AS (
    SELECT t.*, p.processor_name, s.settlement_id, s.settled_at, s.settlement_currency, s.payout_id,
           s.settled_amount_cents,
           coalesce(r1.usd_rate, 1)::DECIMAL(12,6) AS txn_rate,
           coalesce(r2.usd_rate, 1)::DECIMAL(12,6) AS stl_rate
    FROM stg_txn t
    JOIN processors p ON p.processor_id = t.processor_id
    LEFT JOIN stg_stl s ON s.transaction_id = t.transaction_id
    LEFT JOIN stg_fx r1 ON r1.currency = t.currency AND r1.rate_date = CAST(t.created_at AS DATE)
    LEFT JOIN stg_fx r2 ON r2.currency = s.settlement_currency AND r2.rate_date = CAST(s.settled_at AS DATE)
),
settled AS (
    SELECT transaction_id, merchant_id, processor_id, processor_name, transaction_type,
           status AS transaction_status, currency AS txn_currency, created_at,
           (gross_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) AS gross_amount,
           ((gross_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * txn_rate)::DECIMAL(24,8) AS gross_amount_usd,
           (fee_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) AS fee_amount,
           ((fee_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * txn_rate)::DECIMAL(24,8) AS fee_amount_usd,
           (net_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) AS net_amount,
           ((net_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * txn_rate)::DECIMAL(24,8) AS net_amount_usd,
           settlement_id, settled_at, settlement_currency, payout_id,
           CASE WHEN settlement_id IS NOT NULL THEN 'settled' ELSE 'unsettled' END AS settlement_status,
           (settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) AS settled_amount,
           ((settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * stl_rate)::DECIMAL(24,8) AS settled_amount_usd
    FROM settled_raw
),
enriched AS (
    SELECT d.dispute_id, d.transaction_id, d.reason, d.status AS dispute_status,
           (d.amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) AS dispute_amount,
           d.opened_at, d.resolved_at, s.merchant_id, s.processor_id, s.settlement_status, s.settled_amount_usd
    FROM stg_dsp d JOIN settled s ON s.transaction_id = d.transaction_id
),
latest_dsp AS (
    SELECT transaction_id, dispute_id, dispute_status, opened_at AS dispute_opened_at,
           resolved_at AS dispute_resolved_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY opened_at DESC, dispute_id DESC) AS rn
        FROM (SELECT DISTINCT dispute_id, transaction_id, dispute_status, opened_at, resolved_at FROM enriched)
    ) WHERE rn = 1
),
ledger_base AS (
    SELECT s.transaction_id, s.merchant_id, s.processor_id, s.transaction_type, s.txn_currency,
           s.created_at AS transaction_at, s.settlement_status, s.settled_at, s.payout_id,
           s.net_amount_usd AS transaction_amount_usd, s.settled_amount_usd,
           l.dispute_status, l.dispute_resolved_at,
           CASE WHEN l.dispute_status = 'lost' AND s.settlement_status = 'settled' THEN 'bad_debt_writeoff'
                WHEN l.dispute_status = 'open' THEN 'pending_dispute_hold'
                WHEN s.transaction_type = 'refund' THEN 'revenue_reversal'
                WHEN s.transaction_type = 'charge' AND s.settlement_status = 'settled' THEN 'gross_revenue'
                ELSE 'unrecognized' END AS revenue_category
    FROM settled s LEFT JOIN latest_dsp l ON l.transaction_id = s.transaction_id
),
ledger AS (
    SELECT *,
           CASE WHEN settlement_status = 'settled'
                THEN round(settled_amount_usd - transaction_amount_usd, 2)
                ELSE 0 END::DECIMAL(24,2) AS fx_gain_loss_usd,
           CASE WHEN revenue_category = 'bad_debt_writeoff' THEN abs(transaction_amount_usd)
                ELSE 0 END::DECIMAL(24,8) AS bad_debt_writeoff_usd
    FROM ledger_base
),
fct_txn AS (
    SELECT transaction_id, merchant_id, processor_id, transaction_type, transaction_status, txn_currency,
           created_at, CAST(created_at AS DATE) AS transaction_date, gross_amount_usd, fee_amount_usd,
           net_amount_usd, settlement_status, settled_at, settled_amount_usd
    FROM settled
),
fct_dsp AS (
    SELECT dispute_id, transaction_id, merchant_id, processor_id, reason, dispute_status, dispute_amount,
           opened_at, resolved_at,
           CAST(date_diff('day', CAST(opened_at AS DATE), CAST(resolved_at AS DATE)) AS INTEGER) AS days_to_resolve,
           settlement_status AS transaction_settlement_status
    FROM enriched
),
m_txn AS (
    SELECT merchant_id, CAST(date_trunc('month', created_at) AS DATE) AS period_month,
           sum(CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN gross_amount_usd ELSE 0 END)::DECIMAL(24,8) AS gmv,
           sum(CASE WHEN transaction_type = 'refund' THEN gross_amount_usd ELSE 0 END)::DECIMAL(24,8) AS refunds_usd,
           sum(CASE WHEN transaction_type = 'charge' AND transaction_status <> 'failed' THEN fee_amount_usd ELSE 0 END)::DECIMAL(24,8) AS processor_cost_usd,
           CAST(count(*) FILTER (WHERE transaction_type = 'charge') AS BIGINT) AS charge_count
    FROM fct_txn GROUP BY ALL
),
m_led AS (
    SELECT merchant_id, CAST(date_trunc('month', transaction_at) AS DATE) AS period_month,
           sum(bad_debt_writeoff_usd)::DECIMAL(24,8) AS bad_debt_writeoff_usd,
           sum(fx_gain_loss_usd)::DECIMAL(24,2) AS fx_gain_loss_usd
    FROM ledger GROUP BY ALL
),
m_dsp AS (
    SELECT merchant_id, CAST(date_trunc('month', opened_at) AS DATE) AS period_month,
           CAST(count(*) AS BIGINT) AS disputed_transaction_count
    FROM fct_dsp GROUP BY ALL
),
rev_base AS (
    SELECT t.merchant_id, t.period_month, t.gmv, t.refunds_usd,
           coalesce(l.bad_debt_writeoff_usd, 0)::DECIMAL(24,8) AS bad_debt_writeoff_usd,
           coalesce(l.fx_gain_loss_usd, 0)::DECIMAL(24,2) AS fx_gain_loss_usd,
           t.processor_cost_usd, t.charge_count,
           CAST(coalesce(d.disputed_transaction_count, 0) AS BIGINT) AS disputed_transaction_count
    FROM m_txn t
    LEFT JOIN m_led l ON l.merchant_id = t.merchant_id AND l.period_month = t.period_month
    LEFT JOIN m_dsp d ON d.merchant_id = t.merchant_id AND d.period_month = t.period_month
),
rev_mid AS (
    SELECT *, (gmv + refunds_usd - bad_debt_writeoff_usd)::DECIMAL(24,8) AS net_revenue_usd FROM rev_base
),
revenue AS (
    SELECT merchant_id, period_month, gmv, refunds_usd, bad_debt_writeoff_usd, fx_gain_loss_usd,
           processor_cost_usd, charge_count, disputed_transaction_count, net_revenue_usd,
           (net_revenue_usd - processor_cost_usd)::DECIMAL(24,8) AS gross_profit_usd,
           CASE WHEN gmv > 0 THEN (sign(processor_cost_usd) * ((2 * abs(CAST(processor_cost_usd * 100000000 AS HUGEINT)) * 10000 + CAST(gmv * 100000000 AS HUGEINT)) // (2 * CAST(gmv * 100000000 AS HUGEINT))) * 0.0001) END::DECIMAL(10,4) AS take_rate,
           CASE WHEN net_revenue_usd > 0 THEN (sign(net_revenue_usd - processor_cost_usd) * ((2 * abs(CAST((net_revenue_usd - processor_cost_usd) * 100000000 AS HUGEINT)) * 10000 + CAST(net_revenue_usd * 100000000 AS HUGEINT)) // (2 * CAST(net_revenue_usd * 100000000 AS HUGEINT))) * 0.0001) END::DECIMAL(10,4) AS contribution_margin_pct,
           CASE WHEN charge_count > 0 THEN (((2 * CAST(disputed_transaction_count AS HUGEINT) * 10000 + charge_count) // (2 * charge_count)) * 0.0001) END::DECIMAL(10,4) AS chargeback_rate
    FROM rev_mid
)
