"""Schemas of the raw payment feeds as they land.

Money is signed minor units (BIGINT); times are TIMESTAMP_NTZ so results do
not depend on the session time zone; rates are DECIMAL(12,6).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S, _L, _I, _D, _T = StringType(), LongType(), IntegerType(), DateType(), TimestampNTZType()
_RATE = DecimalType(12, 6)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROCESSORS = _schema(
    ("processor_id", _S), ("processor_name", _S), ("settlement_currency", _S), ("payout_delay_days", _I)
)

FX_RATES = _schema(("currency", _S), ("rate_date", _D), ("usd_rate", _RATE), ("published_at", _T))

MERCHANTS = _schema(
    ("merchant_id", _S), ("merchant_name", _S), ("merchant_email", _S), ("category", _S),
    ("country", _S), ("signup_date", _D), ("status", _S), ("source_last_modified", _T),
)

MERCHANT_EXTRACTS = StructType([StructField("extracted_at", _T, True)] + MERCHANTS.fields)

PAYMENT_TRANSACTIONS = _schema(
    ("transaction_id", _S), ("merchant_id", _S), ("processor_id", _S), ("transaction_type", _S),
    ("gross_amount_cents", _L), ("currency", _S), ("fee_amount_cents", _L), ("status", _S),
    ("created_at", _T), ("loaded_at", _T),
)

SETTLEMENTS = _schema(
    ("settlement_id", _S), ("transaction_id", _S), ("settled_amount_cents", _L),
    ("settlement_currency", _S), ("fx_rate_applied", _RATE), ("settled_at", _T),
    ("payout_id", _S), ("loaded_at", _T),
)

DISPUTES = _schema(
    ("dispute_id", _S), ("transaction_id", _S), ("reason", _S), ("status", _S),
    ("amount_cents", _L), ("opened_at", _T), ("resolved_at", _T), ("loaded_at", _T),
)

MARKETING_SPEND = _schema(("cohort_month", _D), ("spend_usd", DecimalType(14, 2)))

FEED_SCHEMAS = {
    "processors": PROCESSORS,
    "fx_rates": FX_RATES,
    "merchants": MERCHANTS,
    "merchant_extracts": MERCHANT_EXTRACTS,
    "payment_transactions": PAYMENT_TRANSACTIONS,
    "settlements": SETTLEMENTS,
    "disputes": DISPUTES,
    "marketing_spend": MARKETING_SPEND,
}
