"""Python UDF twins of native expressions, kept for comparison runs.

Native column expressions stay inside whole-stage code generation; these
Arrow-batched Python UDFs exist to measure what leaving the JVM costs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def minutes_between_udf(start, end) -> Column:
    """Minutes from ``start`` to ``end`` on whole epoch seconds, through an Arrow UDF; NULL in, NULL out.

    The function is built here so that it travels to the workers with the plan.
    """

    def minutes(s, e):
        return (e.dt.floor("s") - s.dt.floor("s")).dt.total_seconds() / 60.0

    udf = F.pandas_udf(minutes, DoubleType())
    col = lambda c: F.col(c) if isinstance(c, str) else c
    return udf(col(start), col(end))
