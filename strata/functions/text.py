"""Text column functions used by the cleaning and reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*parts, sep: str = " ") -> Column:
    """Join name parts with ``sep``, skipping NULL parts but not empty strings.

    All parts NULL gives the empty string.
    """
    return F.concat_ws(sep, *[_col(p) for p in parts])


def replace_dots(c, to: str = "-") -> Column:
    """Replace every ``.`` with ``to`` (for example to mask an IP address)."""
    return F.regexp_replace(_col(c), r"\.", to)


def slice_text(c, pos: int, length: int) -> Column:
    """Characters ``pos`` (1-based) to ``pos + length - 1``, counted in code points."""
    return F.substring(_col(c), pos, length)


def lower_case(c) -> Column:
    """Lower-case a category; spaces are kept."""
    return F.lower(_col(c))


def text_to_whole_number(c) -> Column:
    """Text holding a whole decimal number (spaces around allowed) as bigint, else NULL.

    Used for join keys kept as text: NULL, empty, ``n/a`` and the like become
    NULL instead of raising under ANSI casts.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("bigint"))
