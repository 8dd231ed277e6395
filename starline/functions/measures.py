"""The fact's derived measures.

Both are plain double arithmetic with no rounding or clamping, and a NULL operand
gives NULL. An over-shipped release has a negative remaining quantity. The amount is
priced on the *ordered* quantity, not on what was shipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantity_remaining(ordered: Column | str, shipped: Column | str) -> Column:
    """Ordered minus shipped quantity."""
    return _col(ordered).cast("double") - _col(shipped).cast("double")


def amount(ordered: Column | str, price: Column | str) -> Column:
    """Ordered quantity times the line price."""
    return _col(ordered).cast("double") * _col(price).try_cast("double")
