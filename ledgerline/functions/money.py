"""Exact decimal money arithmetic.

Amounts arrive as signed minor units (cents) in BIGINT. Major units are
DECIMAL(14,2), USD conversions DECIMAL(24,8) and are never rounded, FX gains are
rounded per row to cents. Ratios are rounded half away from zero from the exact
quotient, computed in integer decimal arithmetic so that no intermediate
rounding can flip a tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(14, 2)
RATE = DecimalType(12, 6)
USD = DecimalType(24, 8)
FX_AMOUNT = DecimalType(24, 2)


def cents_to_amount(cents: Column) -> Column:
    """Minor units to major units, exactly: 12345 -> 123.45 (every currency has 2 places)."""
    return (cents.cast(DecimalType(20, 0)) / F.lit(100)).cast(AMOUNT)


def to_usd(amount: Column, rate: Column) -> Column:
    """Amount times a USD rate, unrounded at 8 places. NULL amount gives NULL."""
    return (amount * rate).cast(USD)


def fx_gain_loss(transaction_usd: Column, settled_usd: Column) -> Column:
    """Settled minus booked USD rounded half away from zero to cents; positive is a gain."""
    return F.round(settled_usd - transaction_usd, 2).cast(FX_AMOUNT)


def round_ratio(
    numerator: Column,
    denominator: Column,
    places: int,
    out_precision: int = 10,
    num_scale: int = 8,
    den_scale: int = 8,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs are first cast to decimals of the given scales, which must
    hold them exactly (counts use scale 0). The quotient is then formed on
    unscaled integers: with N and D the unscaled values,
    ``q = N * 10**(places + den_scale - num_scale) / D`` and the rounded result
    is ``sign * floor((2|q_num| + |D|) / (2|D|))``, where the floor is taken
    with an exact remainder. NULL when either input is NULL, D is 0, or the
    result has more digits than its type.
    """
    shift = places + den_scale - num_scale
    n = numerator.cast(DecimalType(38, num_scale))
    d = denominator.cast(DecimalType(38, den_scale))
    n_int = (n * F.lit(10**num_scale)).cast(DecimalType(38, 0))
    d_int = (d * F.lit(10**den_scale)).cast(DecimalType(38, 0))
    num = F.abs(n_int)
    den = F.abs(d_int)
    if shift >= 0:
        num = num * F.lit(10**shift).cast(DecimalType(20, 0))
    else:
        den = den * F.lit(10 ** (-shift)).cast(DecimalType(20, 0))
    top = (num * F.lit(2) + den).cast(DecimalType(38, 0))
    bottom = (den * F.lit(2)).cast(DecimalType(38, 0))
    quotient = ((top - top % bottom) / bottom).cast(DecimalType(38, 0))
    sign = F.when((n_int < 0) != (d_int < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = (quotient * sign).try_cast(DecimalType(out_precision, 0))
    unit = F.lit(Decimal(1).scaleb(-places)).cast(DecimalType(places + 1, places))
    return F.when(d_int != 0, (signed * unit).cast(DecimalType(out_precision, places)))
