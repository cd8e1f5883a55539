"""Connected components on shapes that need many or few rounds."""

from __future__ import annotations

from feedyard.operators.components import connected_components


def _labels(spark, edges):
    rows = spark.createDataFrame(edges, "a string, b string")
    return {r["node"]: r["label"] for r in connected_components(rows).collect()}


def test_long_chain_and_hub_are_one_component_each(spark):
    chain = [f"c{i:04d}" for i in range(301)]
    edges = list(zip(chain, chain[1:])) + [("hub", f"leaf{i:04d}") for i in range(500)]
    labels = _labels(spark, edges)
    assert {labels[n] for n in chain} == {"c0000"}
    assert {v for k, v in labels.items() if k[0] != "c"} == {"hub"}


def test_self_loops_nulls_and_no_edges(spark):
    assert _labels(spark, [("x", "x"), ("y", None), ("b", "a"), ("a", "b")]) == {"x": "x", "a": "a", "b": "a"}
    assert _labels(spark, []) == {}
