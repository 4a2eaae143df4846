import hashlib

from pyspark.sql import functions as F

from strata.llm.fingerprints import compare_with_edits, containment, distinct_shingles, merge_sketches, resemblance, sketch_texts

WORDS = [f"w{i}" for i in range(400)]


def test_estimates_are_exact_for_small_sets_and_near_for_large_ones(spark):
    rows = [(1, " ".join(WORDS[:40]), " ".join(WORDS[10:40])), (2, " ".join(WORDS), " ".join(WORDS[100:]))]
    a = sketch_texts(spark.createDataFrame(rows, "id int, text string, other string")).withColumnRenamed("sketch", "a")
    both = sketch_texts(a.select("id", "a", F.col("other").alias("text"))).select("id", resemblance("a", "sketch"), containment("sketch", "a"), distinct_shingles("a"))
    small, large = sorted(both.collect())
    assert tuple(small) == (1, 26 / 36, 1.0, 36.0)
    assert abs(large[1] - 296 / 396) < 0.12 and large[2] > 0.85 and abs(large[3] - 396) < 100


def test_merged_parts_have_the_sketch_of_the_whole(spark):
    rows = [("a", " ".join(WORDS[:200])), ("a", " ".join(WORDS[196:])), ("b", " ".join(WORDS))]
    merged = merge_sketches(sketch_texts(spark.createDataFrame(rows, "g string, text string")), ["g"]).collect()
    assert merged[0].sketch == merged[1].sketch and len(merged[0].sketch) == 128


def test_every_row_is_compared_with_its_edit_and_successor(odd_docs, no_docs):
    rows = compare_with_edits(odd_docs).collect()
    texts = [r.text or "" for r in odd_docs.orderBy(F.desc_nulls_last("doc_id"), "text").collect()]
    want = [hashlib.sha256((t[: len(t) - len(t) // 3] + n[: len(t) // 3]).encode()).hexdigest() for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert sorted(r.edited_sha256 for r in rows) == sorted(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id == 5}) == 1
    assert compare_with_edits(no_docs).count() == 0
