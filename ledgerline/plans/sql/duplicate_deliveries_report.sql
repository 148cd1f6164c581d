-- standalone
WITH
t AS (SELECT DISTINCT * FROM payment_transactions),
s AS (SELECT DISTINCT * FROM settlements),
d AS (SELECT DISTINCT * FROM disputes),
m AS (SELECT DISTINCT * FROM merchant_extracts)
SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM payment_transactions)::BIGINT AS total_rows,
       (SELECT count(*) FROM t)::BIGINT AS distinct_rows, (SELECT count(DISTINCT transaction_id) FROM t)::BIGINT AS distinct_keys,
       (SELECT count(*) FROM (SELECT transaction_id FROM t GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS keys_with_versions
UNION ALL
SELECT 'settlements', (SELECT count(*) FROM settlements), (SELECT count(*) FROM s), (SELECT count(DISTINCT settlement_id) FROM s),
       (SELECT count(*) FROM (SELECT settlement_id FROM s GROUP BY 1 HAVING count(*) >= 2))
UNION ALL
SELECT 'disputes', (SELECT count(*) FROM disputes), (SELECT count(*) FROM d), (SELECT count(DISTINCT dispute_id) FROM d),
       (SELECT count(*) FROM (SELECT dispute_id FROM d GROUP BY 1 HAVING count(*) >= 2))
UNION ALL
SELECT 'merchant_extracts', (SELECT count(*) FROM merchant_extracts), (SELECT count(*) FROM m),
       (SELECT count(*) FROM (SELECT DISTINCT extracted_at, merchant_id FROM m)),
       (SELECT count(*) FROM (SELECT extracted_at, merchant_id FROM m GROUP BY ALL HAVING count(*) >= 2))
