"""Reading and writing file datasets and catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file holding table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


# Folder names can't tell an empty text from a missing one, so a text column stays in the files, and its folders carry a
# marked copy of it.
FOLDER_SUFFIX = "__folder"


def _folder_text(value: Column) -> Column:
    return F.concat(F.lit("_"), value)


def with_folder_keys(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Add what names the folders of partition columns ``by``, and say which columns those are."""
    texts = [c for c in by if isinstance(df.schema[c].dataType, StringType)]
    keyed = df.withColumns({c + FOLDER_SUFFIX: _folder_text(F.col(c)) for c in texts})
    return keyed, [c + FOLDER_SUFFIX if c in texts else c for c in by]


def write_partitioned(
    df: DataFrame, path: str, by: list[str], mode: str = "errorifexists", tasks: int | None = None, rows_per_file: int = 0
) -> None:
    """One folder per value of ``by``; NULL and the empty text have folders of their own.

    Rows are grouped by the partition columns before writing, so each task
    writes few folders and folders get few files.  By default this is a
    rebalance: adaptive execution sizes the tasks from the data, merging small
    ones and splitting a value that holds a large share of the rows over
    several tasks.  With ``tasks``, rows are range-partitioned on the
    partition columns plus a hash of the whole row into exactly that many.
    ``rows_per_file`` bounds the files' rows unless it is 0.
    """
    keyed, keys = with_folder_keys(df, by)
    if tasks is None:
        clustered = keyed.hint("rebalance", *keys)
    else:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        clustered = keyed.repartitionByRange(tasks, *[F.col(c).asc_nulls_first() for c in keys], spread)
    clustered.write.mode(mode).option("maxRecordsPerFile", rows_per_file).partitionBy(*keys).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace the folders of those values of ``by`` that occur in ``df``; files of all other values stay as they are.

    The first delivery creates the dataset.  One without rows changes nothing.
    """
    keyed, keys = with_folder_keys(df, by)
    writer = keyed.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | None = None, only: dict[str, object] | None = None
) -> DataFrame:
    """Read a partitioned dataset; with ``schema``, columns get the given types and order.

    ``only`` maps partition columns to the value wanted (None for NULL), and only the folders of those values are read.
    """
    df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    for name, value in (only or {}).items():
        df = df.where(F.col(name).eqNullSafe(F.lit(value)))
        if name + FOLDER_SUFFIX in df.columns:
            df = df.where(F.col(name + FOLDER_SUFFIX).eqNullSafe(_folder_text(F.lit(value).cast("string"))))
    names = [c for c in df.columns if not c.endswith(FOLDER_SUFFIX)] if schema is None else schema.fieldNames()
    return df.select(*[F.col(name) for name in names])


# CSV options that make a round trip lossless: NULL is written as an empty
# field and the empty string as a quoted "" (Spark's defaults), values with
# quotes, commas or line breaks are quoted with doubled quotes, spaces are
# never trimmed, and timestamps keep microseconds and their zone.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# On reading, only an unquoted empty field is NULL: a quoted "" stays an empty
# string because no text equals this NULL marker.
CSV_READ_NULL = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header row; see ``CSV_OPTIONS``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header.  With ``schema`` no inference pass is needed."""
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", CSV_READ_NULL)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


# Timestamps are written in UTC with microseconds, so any session reads the same times.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; NULL fields are left out."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines.  With ``schema`` no inference pass is needed, and columns without any value are kept."""
    reader = spark.read.options(**JSON_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def save_table(df: DataFrame, table: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as an external catalog table stored at ``path`` and return it read back by name."""
    df.write.mode(mode).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def number_range(spark: SparkSession, n: int, parts: int = 10) -> DataFrame:
    """Numbers ``0 .. n-1`` with ``part = number % parts`` (int), generated in parallel."""
    return spark.range(n).select(
        F.col("id").alias("number"), (F.col("id") % parts).cast("int").alias("part")
    )


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame registered as a temporary view of that name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
