from collections import Counter

import pytest

from strata.llm.sharding import fill_slots, place


def test_slots_are_even_and_few_move_when_a_shard_goes():
    shards = [f"s{i}" for i in range(20)]
    before, after = fill_slots(shards, 10007), fill_slots(shards[:-1], 10007)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    kept = [a == b for a, b in zip(before, after, strict=True) if b != 19 and a != 19]
    assert sum(kept) / len(kept) > 0.9


def test_equal_keys_share_a_shard(odd_docs, no_docs):
    rows = place(odd_docs, ["doc_id"], ["a", "b", "c"], column="part").collect()
    assert len(rows) == 10 and {r.part for r in rows} <= {"a", "b", "c"}
    assert len({r.part for r in rows if r.doc_id == 5}) == 1
    assert place(no_docs, ["doc_id"], ["a"]).count() == 0


def test_bad_tables_are_refused():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 8)):
        with pytest.raises(ValueError):
            fill_slots(shards, slots)
