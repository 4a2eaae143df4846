"""The corpus jobs over a folder of tables: each takes the session and the folder, and returns one row per document or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, fingerprints, language, packing, quality, quality_rules, secret_scan, sharding, similarity, token_files, toxicity
from strata.llm.tables import LEAST

#: The shards that documents are dealt to, and the one whose loss the report shows.
SHARDS = [f"shard-{i:03d}" for i in range(64)]
LOST_SHARD = SHARDS[17]


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, folder))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, number and checksum of token ids, as read back from compressed token files."""
    path = token_files.token_file_folder(spark)
    token_files.write_token_files(_table(spark, folder), path)
    read = token_files.read_token_files(spark, path)
    return read.select(F.nullif("order", F.lit(LEAST)).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def _fold(folds: int) -> Column:
    """A document's fold by its id, for holding labelled rows back."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; fold 0 of 5 is held back from training."""
    docs = _table(spark, folder).select("doc_id", "text", "lang")
    models = language.fit_languages(docs.filter(_fold(5) != 0).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), models, keep=["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: how many of each known form, and where all of them are."""
    docs = _table(spark, folder).select("doc_id", "text")
    ratios = secret_scan.fit_models(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)
    ranks = F.transform("known", lambda s: s["rank"])
    counts = [F.size(F.filter(ranks, lambda r: r == rank)).cast("bigint").alias(f"n_{kind}") for rank, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list("known"), 256).alias("base_sha256"), secret_scan.span_list("secrets").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; labels of fold 0 of 5 are held back from training."""
    model = toxicity.fit_toxicity(_table(spark, folder), _table(spark, folder, "labels").filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(_table(spark, folder), model, keep=["doc_id"])
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality; labels of fold 1 of 3 are held back from training."""
    model = quality.fit_quality(_table(spark, folder), _table(spark, folder, "labels").filter(_fold(3) != 1))
    scored = quality.score_quality(_table(spark, folder), model, keep=["doc_id"])
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, and the shard it has once one of the shards is lost."""
    placed = sharding.place(_table(spark, folder).select("doc_id"), ["doc_id"], SHARDS)
    return sharding.place(placed, ["doc_id"], [s for s in SHARDS if s != LOST_SHARD], column="shard_after_loss")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_passages(_table(spark, folder), _table(spark, folder, "benchmark"), keep=["doc_id"])
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies: documents sharing 75 % of their five-word shingles, directly or through others."""
    return similarity.link_documents(_table(spark, folder))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, symbols and repetition, and whether it passes the fixed rules and the bands of its language."""
    judged = quality_rules.judge_documents(_table(spark, folder), keep=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "chars_per_token", "fallback_share", "entropy")
