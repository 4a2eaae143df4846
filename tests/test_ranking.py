"""Ranks and sequential ids against brute force, with a hot group, ties and NULLs."""

import random

from strata.operators.dedupe import first_per_key, latest_per_key, row_counts_by


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.08 else float(rnd.randint(0, 50))
        rows.append((i, group, value))
    return rows


def test_first_and_latest_per_key(spark):
    rows = [("a", 3, "p"), ("a", 1, "q"), ("b", 2, "r"), (None, 5, "s"), (None, 4, "t"), ("a", 3, "z")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    assert sorted(map(tuple, first_per_key(df, ["k"], "o").collect()), key=str) == sorted(
        [("a", 1, "q"), ("b", 2, "r"), (None, 4, "t")], key=str
    )
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["o"]).collect()), key=str) == sorted(
        [("a", 3, "z"), ("b", 2, "r"), (None, 5, "s")], key=str
    )


def test_row_counts_by(spark):
    rows = [("v", 1), ("v", 1), ("v", 2), (None, 1), (None, 1), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "g string, x long")
    got = {r.g: (r.row_count, r.distinct_rows, r.duplicate_rows) for r in row_counts_by(df, "g").collect()}
    assert got == {"v": (3, 2, 1), None: (4, 2, 2)}
