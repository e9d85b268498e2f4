"""Intervals of campaign differences on simulated installs."""

import numpy as np
import pytest

from gamepulse.operators.differences import campaign_differences


def test_intervals_cover_the_true_difference(spark):
    rng = np.random.default_rng(11)
    rows, pairs = [], 60
    for k in range(2 * pairs):
        amounts = np.where(rng.random(150) < 0.5, 0.0, rng.exponential(2.0 if k % 2 else 3.0, 150))
        rows += [(f"{k // 2:03}{'b' if k % 2 else 'a'}", float(x)) for x in amounts]
    found = campaign_differences(spark.createDataFrame(rows, "campaign string, revenue double"), draws=1000)
    own = [r for r in found.collect() if r.campaign_a[:3] == r.campaign_b[:3]]
    assert len(own) == pairs
    # The true difference is (3 - 2) / 2; about 5% of intervals may miss it.
    assert sum(r.lower <= 0.5 <= r.upper for r in own) >= 0.85 * pairs
    assert all(r.lower <= r.difference <= r.upper for r in own)


def test_equals_drawing_every_install(spark):
    rng = np.random.default_rng(2)
    a, b = np.append(np.zeros(70), [5.0, 80.0, 0.031, 0.0311]), rng.exponential(1, 90)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [(None, 1.0)]
    [row] = campaign_differences(spark.createDataFrame(rows, "campaign string, revenue double")).collect()
    assert (row.installs_a, row.installs_b, row.difference) == (74, 90, pytest.approx(a.mean() - b.mean()))
    drawn = rng.choice(a, (20_000, 74)).mean(1) - rng.choice(b, (20_000, 90)).mean(1)
    assert 0.01 <= (drawn <= row.lower).mean() and (drawn < row.lower).mean() <= 0.05
    assert 0.01 <= (drawn >= row.upper).mean() and (drawn > row.upper).mean() <= 0.05


def test_one_campaign_has_no_pairs(spark):
    assert campaign_differences(spark.createDataFrame([("a", 1.0)], "campaign string, revenue double")).count() == 0
