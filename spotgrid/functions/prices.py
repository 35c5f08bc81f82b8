"""Price expressions: missing values, exact means, rounding and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "price_eur_mwh"

# Exact decimal form used for means that are rounded afterwards: a sum of
# doubles can turn a true tie such as 95.125 into 95.12499999, so the sum is
# taken in decimal arithmetic, where a tie stays a tie.
_EXACT = "decimal(38,10)"


def clean_price(c=PRICE) -> Column:
    """The stored price with NaN turned into null (a missing price)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def exact_mean(c) -> Column:
    """Mean of a double column computed in decimal arithmetic (null if empty).

    Returns a decimal column; round it with :func:`round_half_even`.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col.cast(_EXACT)), F.count(col))


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals and return a double.

    On a decimal input the rounding is exact.  ``+ 0.0`` removes a negative
    zero, so -0.001 rounds to 0.0 rather than -0.0.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, digits).cast("double") + F.lit(0.0)


def percent(part, whole) -> Column:
    """``part * 100 / whole`` as a double, null when ``whole`` is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))
