import random
import re

import numpy as np

from strata.llm.periodic_runs import collapse_runs, find_runs


def runs_of(words, least=24, periods=3):
    """Every run, by trying all periods."""
    found, n = {}, len(words)
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, periods * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def test_runs_are_those_of_trying_all_periods():
    rng = random.Random(9)
    for _ in range(400):
        words = []
        while len(words) < 40:
            words += rng.choices(range(rng.choice([1, 2, 3])), k=rng.randint(1, 6)) * rng.choice([1, 1, 2, 3, 7])
        assert [tuple(r) for r in find_runs(np.array(words), 2, 2).tolist()] == runs_of(words, 2, 2)


def test_documents_lose_what_runs_repeat(spark):
    rng = random.Random(10)
    texts = ["x " * 23, "x " * 24, "\n" + "a b c " * 7 + "a b c", "a b " * 12 + "c " + "a b " * 12, "A a " * 20]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([0, 50, 200]):
            part = rng.choices(["a", "b", "Ü", "日本"] if rng.random() < 0.5 else [str(i) for i in range(500)], k=rng.randint(1, 30))
            words += part * rng.choice([1, 2, 3, 5, 20])
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    rows = collapse_runs(table, keep=["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = runs_of(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = collapse_runs(odd_docs.withColumnRenamed("known", "runs")).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: [tuple(run) for run in r.runs] for r in rows if r.runs} == {8: [(0, 40_000, 2)]}
    assert {r.doc_id: r.collapsed for r in rows}[8] == "long words"
    assert {r.collapsed for r in rows if r.doc_id in (2, 3, 4)} == {""}
    assert collapse_runs(no_docs).count() == 0
