"""Totals along hierarchies with long chains and circles, against a walk along every chain."""

import random

from strata.operators.hierarchy import totals_below


def walked(parents, values):
    below, direct = {}, {}
    for node in parents:
        seen, at = {node}, node
        while (up := parents.get(at)) in parents and up != at and up not in seen:
            seen.add(up)
            at = up
        for boss in seen - {node}:
            below.setdefault(boss, []).append(values[node] or 0)
        if parents[node] in parents and parents[node] != node:
            direct[parents[node]] = direct.get(parents[node], 0) + 1
    return {(k, direct[k], len(v), sum(v)) for k, v in below.items()}


def check(spark, parents, seed=1):
    rng = random.Random(seed)
    values = {node: rng.choice([None, rng.randint(0, 90)]) for node in parents}
    rows = [(node, up, values[node]) for node, up in parents.items()]
    got = totals_below(spark.createDataFrame(rows, "id long, boss long, pay long"), "id", "boss", "pay").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == walked(parents, values)


def test_chains_and_a_wide_level(spark):
    check(spark, {i: i - 1 if i % 100 else None for i in range(300)} | {i: 7 for i in range(1000, 1200)} | {5000: 4999, 5001: 5001})


def test_circles_of_many_sizes(spark):
    rng = random.Random(4)
    parents = {}
    for start, size in ((0, 2), (10, 3), (20, 1), (30, 40)):
        parents |= {start + i: start + (i + 1) % size for i in range(size)}
    for node in range(100, 250):
        parents[node] = rng.choice(list(parents))
    check(spark, parents)


def test_no_rows_and_no_links(spark):
    check(spark, {1: None, 2: 99, 3: 3})
    assert totals_below(spark.createDataFrame([], "id long, boss long, pay long"), "id", "boss", "pay").count() == 0
