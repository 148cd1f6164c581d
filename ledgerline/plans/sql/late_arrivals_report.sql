-- standalone
WITH e AS (
    SELECT 'payment_transactions' AS table_name, created_at AS ev, loaded_at FROM payment_transactions
    UNION ALL SELECT 'settlements', settled_at, loaded_at FROM settlements
    UNION ALL SELECT 'disputes', coalesce(resolved_at, opened_at), loaded_at FROM disputes
),
d AS (SELECT table_name, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
             CAST(floor(date_diff('microsecond', ev, loaded_at) / 3600000000.0) AS BIGINT) AS dh FROM e)
SELECT table_name, load_month, count(*)::BIGINT AS total_rows, (count(*) FILTER (WHERE dh > 48))::BIGINT AS late_rows,
       max(dh)::BIGINT AS max_delay_hours
FROM d GROUP BY ALL
