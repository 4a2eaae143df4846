import random
import re

import pytest

from strata.llm import decontamination
from strata.llm.decontamination import find_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("at_once", [16 << 20, 200])
def test_hits_are_those_of_comparing_every_window(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(1)
    vocabulary = ["a", "b", "Ü", "c1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 7, 10, 14])))) for i in range(12)] + [(50, None), (51, "..."), (None, "b b b b"), (0, "a Ü a Ü a")]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) + rng.choice(["", ". " + (rng.choice(items)[1] or "")])) for i in range(80)]
    windows = {}
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add("" if name is None else str(name))
    found = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    for r in found.collect():
        own = words(r.text)
        hit, names = set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(names))
        assert [w for a, b in r.spans for w in words(r.text[a:b])] == [own[i] for i in sorted(hit)]


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "CAT sat on the mat and looked at the dog")], "item_id int, text string")
    assert {r.doc_id: r.n_hit for r in find_passages(odd_docs, items).collect() if r.n_hit} == {1: 10}
    assert find_passages(no_docs, items).count() == 0
    assert find_passages(odd_docs, items.limit(0)).filter("n_hit > 0").count() == 0
