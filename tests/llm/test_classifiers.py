import random
import tracemalloc

import numpy as np
import pyarrow as pa

from strata.llm import subwords
from strata.llm.quality import fit_quality, score_quality
from strata.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = [a + b for a in "re to mi fa so la ti do".split() for b in "ka nu pel dor wim".split()]
#: Made-up insults; each has endings that the training texts don't have.
INSULTS = ["grobnik", "schmarl", "vextoid"]


def text(rng, insult: str | None) -> str:
    words = rng.choices(PLAIN, k=rng.randint(20, 200))
    return " ".join([*words[:7], insult, *words[7:]] if insult else words)


def test_insults_are_found_in_long_texts_and_with_new_endings(spark, odd_docs, no_docs):
    rng = random.Random(5)
    train = [(text(rng, rng.choice(INSULTS) + rng.choice(["", "s", "ed"]) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(800)] + [(None, 0), ("", 0), ("x", None), ("y", 7)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(train)], "doc_id int, text string, toxic int")
    model = fit_toxicity(table, table)
    test = [(text(rng, rng.choice(INSULTS) + "ing" if i % 2 else None), i % 2) for i in range(200)]
    rows = score_toxicity(spark.createDataFrame(test, "text string, truth int"), model).collect()
    assert sum((r.score >= 0.5) == r.truth for r in rows) >= 190
    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    assert score_toxicity(no_docs, model).count() == 0


def test_noise_is_told_from_prose(spark, odd_docs, no_docs):
    rng = random.Random(6)
    noise = lambda: " ".join(w + rng.choice(["###", "$$$", "!!"]) for w in rng.choices(PLAIN, k=60))
    rows = [(text(rng, None), 1) if i % 3 else (noise(), 0) for i in range(500)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows[:400])], "doc_id int, text string, quality int")
    model = fit_quality(table, table)
    scored = score_quality(spark.createDataFrame(rows[400:], "text string, truth int"), model).collect()
    assert sum((r.score >= 0.5) == r.truth for r in scored) >= 97
    assert score_quality(odd_docs, model).count() == 10
    unlabelled = fit_quality(odd_docs, no_docs.withColumnRenamed("hits", "quality"))
    assert {r.score for r in score_quality(odd_docs, unlabelled).collect()} == {0.5}


def test_a_text_that_is_kept_travels_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id bigint, text string")
    model = subwords.fit_classifier(pa.array([], pa.string()), np.empty(0, np.int64), (0, 0), 50, False)
    whole, ids = subwords.score_texts(docs, model), subwords.score_texts(docs, model, keep=["doc_id"])
    whole.explain()
    assert "__text" not in capsys.readouterr().out
    assert sorted(map(tuple, whole.collect())) == [(1, "one text", 0.5), (2, None, 0.5)]
    assert sorted(map(tuple, ids.collect())) == [(1, 0.5), (2, 0.5)]


def test_learning_holds_no_table_of_all_subwords_in_memory():
    rng = random.Random(8)
    texts = pa.array([text(rng, None) for _ in range(12_000)])
    subwords.Bags.of(subwords.text_chunks(texts[:1], subwords.SCORED_BYTES))
    tracemalloc.start()
    try:
        bags = subwords.Bags.of(subwords.text_chunks(texts, subwords.SCORED_BYTES))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(bags.ids) == bags.words[-1] > 10_000_000
    assert most < 0.9 * bags.ids.nbytes, (most, bags.ids.nbytes)
    assert not len(subwords.Bags.of(subwords.text_chunks(pa.array(["", None]), subwords.SCORED_BYTES)).ids)
