"""From a raw document table to packed training sequences, in stages that each write their result for the next one.

Every stage takes null and empty texts, repeated rows, and an empty table.  Columns beyond those of a document table come out as they
went in, whatever their names, up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, packing, quality, secret_scan, similarity
from strata.llm.tables import saved


#: The columns that stages know; the names of all others could be those that an operator adds.
KNOWN = {"doc_id", "text", "lang", "source", "n_chars"}


def _renamed(docs: DataFrame) -> DataFrame:
    """The same table with names for unknown columns that no operator uses."""
    return docs.toDF(*(c if c in KNOWN else f"column {i}" for i, c in enumerate(docs.columns)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality from the labelled documents, and let those go that are likelier bad than good; empty texts are judged like any other."""
    rows = _renamed(docs)
    model = quality.fit_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(rows, model).filter("score >= 0.5").select(rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the least id; documents without words all stay."""
    return similarity.one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Let documents go that hold a passage of a benchmark item; documents without words stay."""
    rows, benchmark = _renamed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_passages(rows, benchmark).filter("n_hit = 0").select(rows.columns).toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark; null texts stay null."""
    rows = _renamed(docs)
    ratios = secret_scan.fit_models(secret_scan.labelled_samples(rows))
    masked = secret_scan.redact(secret_scan.find_secrets(rows, ratios))
    length = F.length("text").cast("bigint").alias("n_chars")
    return masked.select(*(length if c == "n_chars" else c for c in rows.columns)).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences; a row for each piece, with its token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
