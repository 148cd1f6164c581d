, l AS (
    SELECT processor_id, date_diff('microsecond', created_at, settled_at) AS v,
           row_number() OVER (PARTITION BY processor_id ORDER BY date_diff('microsecond', created_at, settled_at)) AS rk,
           count(*) OVER (PARTITION BY processor_id) AS n
    FROM fct_txn WHERE settlement_status = 'settled'
)
SELECT processor_id, any_value(n)::BIGINT AS settled_rows,
       (min(v) FILTER (WHERE rk >= (50 * n + 99) // 100)) / 3600000000.0 AS p50_hours,
       (min(v) FILTER (WHERE rk >= (90 * n + 99) // 100)) / 3600000000.0 AS p90_hours,
       (min(v) FILTER (WHERE rk >= (99 * n + 99) // 100)) / 3600000000.0 AS p99_hours
FROM l GROUP BY processor_id
