"""Row changes expressed as DataFrame transforms.

Three-valued logic is explicit: a row is deleted or updated only where the
predicate is true; a NULL predicate keeps the row unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key


def _pred(p) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def matches(predicate) -> Column:
    """True only where ``predicate`` is true (never NULL)."""
    return F.coalesce(_pred(predicate), F.lit(False))


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` is not true (false or NULL) are kept."""
    return df.where(~matches(predicate))


def update_where(df: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Assign ``assignments`` (column -> value or Column) where ``predicate`` is true.

    The predicate and every right-hand side see the old row, so assignments
    may swap columns; column types are kept.
    """
    hit = matches(predicate)
    cols = []
    for f in df.schema.fields:
        if f.name in assignments:
            value = assignments[f.name]
            value = value if isinstance(value, Column) else F.lit(value)
            cols.append(F.when(hit, value.cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Replace target rows whose keys occur in ``source`` and insert the other source rows.

    Within ``source`` the greatest row by ``order_cols`` wins per key (identical
    rows count once).  NULL keys never match.
    """
    winners = latest_per_key(source.select(*target.columns), keys, order_cols)
    kept = target.join(winners.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(winners)
