import random

import pytest

from strata.llm import similarity
from strata.llm.similarity import link_documents, one_of_each
from strata.operators.components import connected_components


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


@pytest.mark.parametrize("block", [1000, 4])
def test_classes_are_those_of_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_SETS", block)
    rng = random.Random(2)
    shared = [f"s{i}" for i in range(40)]
    texts = []
    for family in range(12):
        base = [f"{family}w{rng.randint(0, 999)}" for _ in range(rng.choice([3, 6, 30, 90]))] + shared * rng.choice([0, 1])
        for _ in range(rng.choice([1, 2, 15])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    rows = [(100 - i, t) for i, t in enumerate(texts + texts[:5] + [None, "", " "])]
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[b] < low[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low[a], changed = low[b], True
    found = link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), low[i]) for i, s in sets.items()}


def test_a_quoted_passage_does_not_make_unlike_texts_meet(spark, monkeypatch):
    """Made-up texts that have nothing in common but one passage; small blocks, so that large groups would be compared block by block."""
    monkeypatch.setattr(similarity, "BLOCK_SETS", 10)
    passage = [f"quoted{i}" for i in range(14)]
    docs = spark.createDataFrame([(i, " ".join([f"t{i}w{j}" for j in range(60)] + passage)) for i in range(300)], "doc_id bigint, text string")
    sets = similarity._sets_of(docs, "doc_id", "text", docs.select(docs.doc_id.alias("key")))
    assert similarity._meetings(sets).count() <= 3 * 300


def test_odd_rows(odd_docs, no_docs):
    rows = link_documents(odd_docs).collect()
    assert len(rows) == 10 and all(r.component_id == r.doc_id for r in rows)
    assert one_of_each(odd_docs).count() == 9 and one_of_each(odd_docs).columns == odd_docs.columns
    assert link_documents(no_docs).count() == 0


def test_one_row_of_each_class_stays_whatever_the_keys(spark):
    """Made-up rows: repeated ones, copies without a key, and one key with two texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a + " more"), (None, a), (3, b), (3, b.upper()), (None, c), (None, c), (None, c + " more"), (4, d), (2, "another text"), (5, d), (None, None), (6, ""), (6, "")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sorted((r.doc_id or 0, (r.text or "").lower().removesuffix(" more")) for r in kept)
    assert found == sorted([(1, a), (3, b), (0, c), (4, d), (2, "another text"), (0, ""), (6, ""), (6, "")])


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 50)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50}
