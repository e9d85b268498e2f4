"""The churn-propensity model scores only held-out installs and ranks them
better than chance by a clear margin."""

from pyspark.sql import functions as F

from gamepulse.operators import propensity
from gamepulse.plans import chains
from gamepulse.sources.events import drop_clock_skew
from gamepulse.sources.export import Export


def _auc(pairs):
    pos = [r for r, y in pairs if y]
    neg = [r for r, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_scores(spark, mid_dir):
    x = Export(spark, mid_dir)
    ev = x.events()
    matched = chains.matched_players(ev, x.install_reports()).cache()
    scores = propensity.churn_propensity(drop_clock_skew(ev), matched).cache()
    held_out = matched.where(~propensity.in_training_split(F.col("af_id")))
    assert scores.count() == held_out.count() > 0
    assert scores.join(matched.where(propensity.in_training_split(F.col("af_id"))), "af_id").count() == 0
    rows = scores.join(matched.select("af_id", "inactive"), "af_id").collect()
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert _auc([(r.risk, r.inactive) for r in rows]) >= 0.65
