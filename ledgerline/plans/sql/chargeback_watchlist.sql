, facts AS (
    SELECT merchant_id, CAST(created_at AS DATE) AS d, 1 AS c, 0 AS x FROM fct_txn WHERE transaction_type = 'charge'
    UNION ALL SELECT merchant_id, CAST(opened_at AS DATE), 0, 1 FROM fct_dsp
),
per_day AS (SELECT coalesce(merchant_id, '-') AS m, d, sum(c) AS c, sum(x) AS x FROM facts WHERE d <= DATE '2025-12-31' GROUP BY ALL),
calendar AS (
    SELECT m, CAST(unnest(generate_series(first_day, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT m, min(d) AS first_day FROM per_day GROUP BY m)
),
trailing_counts AS (
    SELECT m, k.d, sum(c) OVER w AS c, sum(x) OVER w AS x
    FROM calendar k LEFT JOIN per_day p USING (m, d)
    WINDOW w AS (PARTITION BY m ORDER BY k.d ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
),
over_limit AS (
    SELECT m, d, x::DOUBLE / c::DOUBLE AS rate, date_diff('day', DATE '2000-01-01', d) - row_number() OVER (PARTITION BY m ORDER BY d) AS run
    FROM trailing_counts WHERE c > 0 AND x * 100 > c
)
SELECT nullif(m, '-') AS merchant_id, min(d) AS starts_on, max(d) AS ends_on, max(rate) AS peak_rate, arg_max(d, (rate, -date_diff('day', DATE '2000-01-01', d))) AS peak_on
FROM over_limit GROUP BY m, run
