"""Column -> Column helpers shared by the operators."""

from ledgerline.functions.money import (
    AMOUNT,
    FX_AMOUNT,
    RATE,
    USD,
    cents_to_amount,
    fx_gain_loss,
    round_ratio,
    to_usd,
)
from ledgerline.functions.text import mask_pii, normalize_code, normalize_currency
from ledgerline.functions.dates import (
    floor_div,
    micros_between,
    month_start,
    months_between_boundaries,
    period_start,
)
from ledgerline.functions.accounting import (
    REVENUE_CATEGORIES,
    categorize_revenue,
    recognize_bad_debt,
    settlement_status,
)

__all__ = [
    "AMOUNT", "FX_AMOUNT", "RATE", "USD", "cents_to_amount", "fx_gain_loss",
    "round_ratio", "to_usd", "mask_pii", "normalize_code", "normalize_currency",
    "floor_div", "micros_between", "month_start", "months_between_boundaries",
    "period_start", "REVENUE_CATEGORIES", "categorize_revenue",
    "recognize_bad_debt", "settlement_status",
]
