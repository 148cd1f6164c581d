"""Text normalization and masking of personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mask run put in place of hidden characters.
MASK_CHAR = "*"
MASK_RUN = 5


def normalize_code(col: Column) -> Column:
    """Trim and lower-case a code so that case and padding never matter."""
    return F.lower(F.trim(col))


def normalize_currency(col: Column) -> Column:
    """Trim and upper-case an ISO currency code."""
    return F.upper(F.trim(col))


def mask_pii(col: Column, mask_char: str = MASK_CHAR) -> Column:
    """Mask an e-mail address or other identifier.

    NULL stays NULL. With an '@': the first two characters, five mask
    characters, then everything from the first '@'. Without one: the first
    character and five mask characters. Lengths count Unicode code points.
    A local part of one character shows the '@' twice ('a@x' -> 'a@*****@x').
    """
    run = F.lit(mask_char * MASK_RUN)
    at = F.instr(col, "@")
    with_at = F.concat(F.substring(col, 1, 2), run, col.substr(at, F.length(col)))
    without_at = F.concat(F.substring(col, 1, 1), run)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(at > 0, with_at).otherwise(without_at)
