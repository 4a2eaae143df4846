"""Profiling and cleaning of a table's columns.

Every profile here is computed in one aggregation pass over the input (a
single partial-then-final aggregate), whatever the number of columns, and
then unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def _stack(totals: DataFrame, names: list[str], fields: list[str], out: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate with columns ``<field>__<name>`` into one row per name."""
    entries = []
    for name in names:
        entries.append(f"'{name}'")
        entries.extend(f"`{field}__{name}`" for field in fields)
    cols = ", ".join(out)
    return totals.selectExpr(f"stack({len(names)}, {', '.join(entries)}) AS (column_name, {cols})")


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``; an empty string is not NULL."""
    cols = cols or df.columns
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in cols])
    out = _stack(totals, cols, ["n"], ["null_count"])
    return out.select("column_name", F.col("null_count").cast("bigint"))


def null_and_empty_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``null_count`` and ``empty_count`` (exactly ``""``; 0 for non-text columns)."""
    cols = cols or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if isinstance(types[c], StringType):
            aggs.append(F.count_if(F.col(c) == "").alias(f"e__{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e__{c}"))
    out = _stack(df.agg(*aggs), cols, ["n", "e"], ["null_count", "empty_count"])
    return out.select(
        "column_name", F.col("null_count").cast("bigint"), F.col("empty_count").cast("bigint")
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Typed summary per column: non_null, mean, stddev (sample), min_value, max_value as doubles."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c__{c}"),
            F.avg(x).alias(f"a__{c}"),
            F.stddev_samp(x).alias(f"s__{c}"),
            F.min(x).alias(f"lo__{c}"),
            F.max(x).alias(f"hi__{c}"),
        ]
    out = _stack(df.agg(*aggs), cols, ["c", "a", "s", "lo", "hi"], ["non_null", "mean", "stddev", "min_value", "max_value"])
    return out.select(
        "column_name",
        F.col("non_null").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
    )


def column_totals(df: DataFrame, col: str) -> DataFrame:
    """Global min, max, mean (double), exact sum (decimal(38,0)) and row count of a whole-number column."""
    x = F.col(col)
    return df.agg(
        F.min(x).alias(f"min_{col}"),
        F.max(x).alias(f"max_{col}"),
        F.avg(x).cast("double").alias(f"mean_{col}"),
        F.sum(x.cast("decimal(38,0)")).cast("decimal(38,0)").alias(f"sum_{col}"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn values that are exactly ``""`` into NULL in string columns; ``" "`` is kept."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = set(cols or string_cols) & string_cols
    return df.select(
        *[
            F.when(F.col(c) != "", F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a NULL in any ``subset`` column."""
    return df.dropna(subset=subset)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs column by column; other columns are untouched."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
            if c in values
            else F.col(c)
            for c in df.columns
        ]
    )


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Distinct values of ``col`` with their row counts; NULL and ``""`` are separate values."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
