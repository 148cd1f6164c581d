, legs AS (
    SELECT t.processor_id, t.currency AS txn_currency, s.settlement_currency, s.settled_amount_cents, s.fx_rate_applied::DOUBLE AS applied,
           coalesce(a.usd_rate, CASE WHEN t.currency = 'USD' THEN 1 END)::DOUBLE AS rate_from,
           coalesce(b.usd_rate, CASE WHEN s.settlement_currency = 'USD' THEN 1 END)::DOUBLE AS rate_to
    FROM stg_stl s JOIN stg_txn t ON t.transaction_id = s.transaction_id
    LEFT JOIN stg_fx a ON a.currency = t.currency AND a.rate_date = CAST(t.created_at AS DATE)
    LEFT JOIN stg_fx b ON b.currency = s.settlement_currency AND b.rate_date = CAST(s.settled_at AS DATE)
    WHERE t.currency <> s.settlement_currency
),
priced AS (SELECT *, coalesce(applied > 0 AND rate_from > 0 AND rate_to > 0, false) AS ok FROM legs)
SELECT processor_id, txn_currency, settlement_currency, count(*) AS legs, count(*) FILTER (WHERE NOT ok) AS unpriced_legs,
       avg(1 - applied / (rate_from / rate_to)) FILTER (WHERE ok) AS avg_markup,
       sum(settled_amount_cents / 100 * (rate_from / rate_to / applied - 1) * rate_to) FILTER (WHERE ok) AS markup_usd
FROM priced GROUP BY ALL
