-- standalone
WITH l AS (
    SELECT 'payment_transactions' AS table_name, max(loaded_at) AS latest FROM payment_transactions
    UNION ALL SELECT 'settlements', max(loaded_at) FROM settlements
    UNION ALL SELECT 'disputes', max(loaded_at) FROM disputes
    UNION ALL SELECT 'fx_rates', max(published_at) FROM fx_rates
    UNION ALL SELECT 'merchants', max(source_last_modified) FROM merchants
    UNION ALL SELECT 'merchant_extracts', max(extracted_at) FROM merchant_extracts
)
SELECT table_name, latest,
       CAST(floor(date_diff('microsecond', latest, TIMESTAMP '2026-04-01 00:00:00') / 60000000.0) AS BIGINT) AS lag_minutes,
       floor(date_diff('microsecond', latest, TIMESTAMP '2026-04-01 00:00:00') / 60000000.0) > 36 * 60 AS stale
FROM l
