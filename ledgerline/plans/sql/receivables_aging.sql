, c AS (
    SELECT transaction_id, any_value(processor_id) AS processor_id, any_value(created_at) AS created_at,
           any_value(net_amount_usd) AS net, bool_or(settled_at <= TIMESTAMP '2025-12-31 23:59:59.999999') AS s
    FROM fct_txn
    WHERE transaction_type = 'charge' AND transaction_status IN ('captured', 'disputed')
      AND created_at <= TIMESTAMP '2025-12-31 23:59:59.999999'
    GROUP BY transaction_id
),
b AS (SELECT *, date_diff('day', CAST(created_at AS DATE), DATE '2025-12-31') AS age FROM c WHERE NOT coalesce(s, false))
SELECT processor_id,
       CASE WHEN age >= 91 THEN '91+' WHEN age >= 31 THEN '31-90' WHEN age >= 8 THEN '8-30' WHEN age >= 3 THEN '3-7' ELSE '0-2' END AS age_bucket,
       count(*)::BIGINT AS transactions, sum(net)::DECIMAL(24,8) AS net_amount_usd
FROM b GROUP BY ALL
