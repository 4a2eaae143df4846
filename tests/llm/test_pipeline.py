import os

import corpus_pipeline
from strata.llm.decontamination import find_passages


def test_stages_take_effect_and_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == first.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).filter("n_hit > 0").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_and_columns_pass_every_stage(spark, tmp_path):
    """Made-up tables: null and repeated rows, and extra columns named like those that operators add."""
    text = "a quite ordinary sentence about the weather in the hills and the sea"
    extra = dict.fromkeys(["score", "hits", "items", "spans", "n_words", "n_hit", "known", "secrets", "label"], 77.0)
    texts = [text, text, None, "", "password = Zq8xK2mV9tLw4RbN", text + " again"]
    rows = [(i // 2, t, "en", "s", len(t or ""), *extra.values()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} double" for c in extra))
    spark.createDataFrame([(0, 1), (1, 1), (2, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", "no such passage")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, str(tmp_path))
            found = kept.collect()
            assert kept.schema.names == docs.schema.names
            assert all(r[c] == 77.0 for r in found for c in extra)
            assert len(found) == (0 if table is not docs else {"near_copies": 4}.get(name, 6))
            if name == "secrets" and found:
                assert [r.text for r in found if r.doc_id == 2] == ["[secret]", text + " again"]
