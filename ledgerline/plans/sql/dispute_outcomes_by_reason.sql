, c AS (
    SELECT reason, count(*) FILTER (WHERE status = 'open') AS o, count(*) FILTER (WHERE status = 'won') AS w,
           count(*) FILTER (WHERE status = 'lost') AS l, sum(amount_cents) AS amt
    FROM stg_dsp GROUP BY reason
)
SELECT reason, o::BIGINT AS open_disputes, w::BIGINT AS won_disputes, l::BIGINT AS lost_disputes,
       CASE WHEN w + l > 0 THEN ((2 * CAST(w AS HUGEINT) * 10000 + (w + l)) // (2 * (w + l))) * 0.0001 END::DECIMAL(10,4) AS win_rate,
       amt::BIGINT AS amount_cents
FROM c
