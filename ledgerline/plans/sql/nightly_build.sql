, dim_date AS (
    SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM (SELECT CAST(date_trunc('year', min(created_at)) AS DATE) AS lo,
                 CAST(date_trunc('year', max(created_at)) AS DATE) + INTERVAL 1 YEAR AS hi FROM stg_txn)
),
mm_act AS (
    SELECT r.merchant_id, r.period_month FROM revenue r JOIN stg_mer m ON m.merchant_id = r.merchant_id
),
mm AS (SELECT m.merchant_id FROM stg_mer m),
rec_src AS (
    SELECT coalesce(round(sum((s.settled_amount_cents::DECIMAL(20,0) * 0.01)::DECIMAL(14,2) * coalesce(r.usd_rate, 1)), 2), 0)::DECIMAL(24,2) AS v
    FROM stg_stl s LEFT JOIN stg_fx r ON r.currency = s.settlement_currency AND r.rate_date = CAST(s.settled_at AS DATE)
),
rec_led AS (SELECT coalesce(round(sum(settled_amount_usd), 2), 0)::DECIMAL(24,2) AS v FROM ledger WHERE settlement_status = 'settled')
SELECT 'unique:stage_merchants.merchant_id' AS check_name, 'stage_merchants' AS table_name, (SELECT count(*) FROM (SELECT merchant_id FROM stg_mer WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:stage_merchants.merchant_id', 'stage_merchants', (SELECT count(*) FROM stg_mer WHERE merchant_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:processors.processor_id' AS check_name, 'processors' AS table_name, (SELECT count(*) FROM (SELECT processor_id FROM processors WHERE processor_id IS NOT NULL GROUP BY processor_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:processors.processor_id', 'processors', (SELECT count(*) FROM processors WHERE processor_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:stage_transactions.transaction_id' AS check_name, 'stage_transactions' AS table_name, (SELECT count(*) FROM (SELECT transaction_id FROM stg_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:stage_transactions.transaction_id', 'stage_transactions', (SELECT count(*) FROM stg_txn WHERE transaction_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:stage_settlements.settlement_id' AS check_name, 'stage_settlements' AS table_name, (SELECT count(*) FROM (SELECT settlement_id FROM stg_stl WHERE settlement_id IS NOT NULL GROUP BY settlement_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:stage_settlements.settlement_id', 'stage_settlements', (SELECT count(*) FROM stg_stl WHERE settlement_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:stage_disputes.dispute_id' AS check_name, 'stage_disputes' AS table_name, (SELECT count(*) FROM (SELECT dispute_id FROM stg_dsp WHERE dispute_id IS NOT NULL GROUP BY dispute_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:stage_disputes.dispute_id', 'stage_disputes', (SELECT count(*) FROM stg_dsp WHERE dispute_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:dim_merchant.merchant_id' AS check_name, 'dim_merchant' AS table_name, (SELECT count(*) FROM (SELECT merchant_id FROM stg_mer WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:dim_merchant.merchant_id', 'dim_merchant', (SELECT count(*) FROM stg_mer WHERE merchant_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:dim_processor.processor_id' AS check_name, 'dim_processor' AS table_name, (SELECT count(*) FROM (SELECT processor_id FROM processors WHERE processor_id IS NOT NULL GROUP BY processor_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:dim_processor.processor_id', 'dim_processor', (SELECT count(*) FROM processors WHERE processor_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:dim_date.date_day' AS check_name, 'dim_date' AS table_name, (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:dim_date.date_day', 'dim_date', (SELECT count(*) FROM dim_date WHERE date_day IS NULL)::BIGINT
UNION ALL
SELECT 'unique:build_ledger.transaction_id' AS check_name, 'build_ledger' AS table_name, (SELECT count(*) FROM (SELECT transaction_id FROM ledger WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:build_ledger.transaction_id', 'build_ledger', (SELECT count(*) FROM ledger WHERE transaction_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:fct_transactions.transaction_id' AS check_name, 'fct_transactions' AS table_name, (SELECT count(*) FROM (SELECT transaction_id FROM fct_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:fct_transactions.transaction_id', 'fct_transactions', (SELECT count(*) FROM fct_txn WHERE transaction_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:fct_disputes.dispute_id' AS check_name, 'fct_disputes' AS table_name, (SELECT count(*) FROM (SELECT dispute_id FROM fct_dsp WHERE dispute_id IS NOT NULL GROUP BY dispute_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:fct_disputes.dispute_id', 'fct_disputes', (SELECT count(*) FROM fct_dsp WHERE dispute_id IS NULL)::BIGINT
UNION ALL
SELECT 'unique:merchant_metrics.merchant_id' AS check_name, 'merchant_metrics' AS table_name, (SELECT count(*) FROM (SELECT merchant_id FROM mm WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'not_null:merchant_metrics.merchant_id', 'merchant_metrics', (SELECT count(*) FROM mm WHERE merchant_id IS NULL)::BIGINT
UNION ALL
SELECT 'not_null:stage_fx_rates.currency', 'stage_fx_rates', (SELECT count(*) FROM stg_fx WHERE currency IS NULL)::BIGINT
UNION ALL
SELECT 'not_null:stage_fx_rates.rate_date', 'stage_fx_rates', (SELECT count(*) FROM stg_fx WHERE rate_date IS NULL)::BIGINT
UNION ALL
SELECT 'accepted_values:stage_merchants.status', 'stage_merchants', (SELECT count(*) FROM stg_mer WHERE status IS NOT NULL AND status NOT IN ('active', 'suspended', 'churned'))::BIGINT
UNION ALL
SELECT 'accepted_values:stage_transactions.transaction_type', 'stage_transactions', (SELECT count(*) FROM stg_txn WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('charge', 'refund'))::BIGINT
UNION ALL
SELECT 'accepted_values:stage_transactions.status', 'stage_transactions', (SELECT count(*) FROM stg_txn WHERE status IS NOT NULL AND status NOT IN ('captured', 'refunded', 'disputed', 'failed'))::BIGINT
UNION ALL
SELECT 'accepted_values:stage_disputes.status', 'stage_disputes', (SELECT count(*) FROM stg_dsp WHERE status IS NOT NULL AND status NOT IN ('open', 'won', 'lost'))::BIGINT
UNION ALL
SELECT 'accepted_values:build_ledger.revenue_category', 'build_ledger', (SELECT count(*) FROM ledger WHERE revenue_category IS NOT NULL AND revenue_category NOT IN ('bad_debt_writeoff', 'pending_dispute_hold', 'revenue_reversal', 'gross_revenue', 'unrecognized'))::BIGINT
UNION ALL
SELECT 'relationships:stage_transactions.merchant_id', 'stage_transactions', (SELECT count(*) FROM stg_txn WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM stg_mer WHERE merchant_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'relationships:revenue_by_merchant_month.merchant_id', 'revenue_by_merchant_month', (SELECT count(*) FROM revenue WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM stg_mer WHERE merchant_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'relationships:stage_transactions.processor_id', 'stage_transactions', (SELECT count(*) FROM stg_txn WHERE processor_id IS NOT NULL AND processor_id NOT IN (SELECT processor_id FROM processors WHERE processor_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'relationships:stage_settlements.transaction_id', 'stage_settlements', (SELECT count(*) FROM stg_stl WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM stg_txn))::BIGINT
UNION ALL
SELECT 'relationships:stage_disputes.transaction_id', 'stage_disputes', (SELECT count(*) FROM stg_dsp WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM stg_txn))::BIGINT
UNION ALL
SELECT 'range:build_ledger.bad_debt_writeoff_usd', 'build_ledger', (SELECT count(*) FROM ledger WHERE bad_debt_writeoff_usd < 0)::BIGINT
UNION ALL
SELECT 'range:revenue_by_merchant_month.gmv', 'revenue_by_merchant_month', (SELECT count(*) FROM revenue WHERE gmv < 0)::BIGINT
UNION ALL
SELECT 'range:revenue_by_merchant_month.take_rate', 'revenue_by_merchant_month', (SELECT count(*) FROM revenue WHERE take_rate < 0 OR take_rate > 1)::BIGINT
UNION ALL
SELECT 'unique_combination:revenue_by_merchant_month.merchant_id,period_month', 'revenue_by_merchant_month', (SELECT count(*) FROM (SELECT merchant_id, period_month FROM revenue WHERE merchant_id IS NOT NULL AND period_month IS NOT NULL GROUP BY ALL HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'dispute_amounts:fct_disputes.dispute_amount', 'fct_disputes', (SELECT count(*) FROM fct_dsp d JOIN fct_txn t ON t.transaction_id = d.transaction_id WHERE d.dispute_amount > abs(t.gross_amount_usd) + 0.01)::BIGINT
UNION ALL
SELECT 'reconcile:build_ledger.settled_amount_usd', 'build_ledger', (SELECT CASE WHEN abs(src.v - led.v) <= 0.01 THEN 0 ELSE 1 END FROM rec_src src, rec_led led)::BIGINT
