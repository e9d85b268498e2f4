"""Top products against all products."""

import numpy as np
import pytest

from gamepulse.llm import top_products
from gamepulse.llm.top_products import top_inner_products


@pytest.mark.parametrize(("spread", "block"), [(3, 4096), (500, 20)])
def test_matches_all_products(spark, monkeypatch, spread, block):
    monkeypatch.setattr(top_products, "QUERY_BLOCK", block)
    rng = np.random.default_rng(spread)
    scale = rng.integers(0, 4, (900, 1)) * np.linspace(3, 0.2, 12)
    x = np.floor(rng.normal(0, spread, (900, 12)) * scale).astype(int)
    x[100:400] = x[100]
    rows = [(i, x[i].tolist()) for i in range(900)]
    extra = [(None, [1] * 12), (2000, None)]
    table = spark.createDataFrame(rows + extra, "id long, vector array<long>")
    got = sorted(tuple(r) for r in top_inner_products(table.where("id % 10 = 0"), table, 7).collect())
    want = []
    for q in range(0, 900, 10):
        score = x @ x[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-score[i], i))[:7]
        want += [(q, r, i, int(score[i])) for r, i in enumerate(best, 1)]
    assert got == want


def test_few_vectors_and_odd_lengths(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [])], "id long, vector array<long>")
    assert [tuple(r) for r in top_inner_products(table, table).orderBy("query_id", "rank").collect()] == [
        (1, 1, 2, 3), (1, 2, 3, 0), (2, 1, 1, 3), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0),
    ]
    assert top_inner_products(table.limit(0), table).count() == 0
    assert top_inner_products(table, table.limit(0)).count() == 0
