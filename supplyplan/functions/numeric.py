"""Column helpers for rounding.

Rounding is half-to-even on the scaled value (``rint(x * 10^d) / 10^d``), which
agrees with NumPy and with DuckDB's ``round_even``; Spark's ``round`` rounds
halves up and ``bround`` works on the decimal expansion, so both can differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_even(x, digits: int = 0) -> Column:
    """Half-to-even rounding to ``digits`` decimals, null-preserving."""
    c = col_of(x)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def settle(x, digits: int = 6) -> Column:
    """Round away float noise before a comparison or a second rounding."""
    return round_even(x, digits)
