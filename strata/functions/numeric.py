"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int = 4) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Spark rounds the shortest decimal form of the double, so 1.00005 rounds
    up to 1.0001 although its binary value lies just below the half.
    """
    return F.round(_col(c), places)


def whole_number_between(c, low: int, high: int) -> Column:
    """True when ``c`` is a whole number in ``[low, high]``; NULL input gives false."""
    c = _col(c)
    return F.coalesce((c == F.floor(c)) & c.between(low, high), F.lit(False))
