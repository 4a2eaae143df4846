"""Customer ids of one person."""

from strata.operators.components import connected_components

SCHEMA = "id string, email string, address string, firstname string, lastname string"


def test_long_chains_and_circles_are_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50}
