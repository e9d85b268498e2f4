"""Connected components against answers known by construction."""

import random

from gamepulse.operators.components import connected_components


def test_long_chain_in_random_order(spark):
    nodes = list(range(1000))
    random.Random(4).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:], strict=False)), "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1000), 0)


def test_loops_nulls_repeats_and_separate_parts(spark):
    rows = [(5, 5), (None, 3), (2, 9), (9, 2), (9, 4), (7, 8), (7, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {2: 2, 9: 2, 4: 2, 7: 7, 8: 7}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
