"""Campaign reports against their DuckDB statements."""

import pytest

from gamepulse.operators import campaigns as cp
from gamepulse.plans import chains
from gamepulse.sources.export import Export
from tests.conftest import assert_same, duck_for


def _inputs(x):
    return chains.campaign_inputs(x.events(), x.install_reports())


def _grid(x):
    kept, attrs, dmap, last = _inputs(x)
    return cp.retention_grid(attrs, cp.install_activity_days(kept, dmap), last)


def _summary(x):
    kept, attrs, dmap, last = _inputs(x)
    reports = x.install_reports()
    act = cp.install_activity_days(kept, dmap)
    return cp.campaign_summary(
        chains.installs_table(reports, *chains.install_range(x.events())),
        chains.matched_players(x.events(), reports),
        cp.campaign_retention(attrs, act, last),
        cp.campaign_ltv(kept, attrs, dmap, last),
        cp.monetisation(kept, attrs, dmap),
    )


def _call(fn, *which):
    def run(x):
        kept, attrs, dmap, last = _inputs(x)
        pool = {"kept": kept, "attrs": attrs, "dmap": dmap, "last": last}
        if "act" in which:
            pool["act"] = cp.install_activity_days(kept, dmap)
        return fn(*[pool[w] for w in which])

    return run


CASES = {
    "install_attributes": (lambda x: _inputs(x)[1], cp.INSTALL_ATTRIBUTES_SQL),
    "install_activity_days": (_call(cp.install_activity_days, "kept", "dmap"), cp.INSTALL_ACTIVITY_DAYS_SQL),
    "campaign_ltv": (_call(cp.campaign_ltv, "kept", "attrs", "dmap", "last"), cp.CAMPAIGN_LTV_SQL),
    "campaign_retention": (_call(cp.campaign_retention, "attrs", "act", "last"), cp.CAMPAIGN_RETENTION_SQL),
    "country_retention": (_call(cp.country_retention, "attrs", "act", "last"), cp.COUNTRY_RETENTION_SQL),
    "campaign_ltv_curve": (
        _call(lambda k, a, d, last: cp.campaign_ltv(k, a, d, last, cp.CURVE_DAYS), "kept", "attrs", "dmap", "last"),
        cp.CAMPAIGN_LTV_CURVE_SQL,
    ),
    "retention_grid": (_grid, cp.RETENTION_GRID_SQL),
    "retention_wilson": (lambda x: cp.with_wilson(_grid(x)), cp.RETENTION_WILSON_SQL),
    "pooled_retention": (lambda x: cp.pooled_retention(_grid(x)), cp.POOLED_RETENTION_SQL),
    "monetisation": (_call(cp.monetisation, "kept", "attrs", "dmap"), cp.MONETISATION_SQL),
    "second_purchase_rate": (_call(cp.second_purchase_rate, "kept", "attrs", "dmap"), cp.SECOND_PURCHASE_RATE_SQL),
    "purchase_ladder": (_call(cp.purchase_ladder, "kept", "attrs", "dmap"), cp.PURCHASE_LADDER_SQL),
    "iap_purchase_extract": (_call(cp.iap_purchase_extract, "kept", "dmap"), cp.IAP_PURCHASE_EXTRACT_SQL),
    "campaign_summary": (_summary, cp.CAMPAIGN_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(Export(spark, folder)), duck_for(folder), sql)


def test_wilson_examples(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(10, 5), (10, 0), (0, 0)], "size bigint, retained bigint")
    rows = cp.with_wilson(df).orderBy(F.desc("size"), F.desc("retained")).collect()
    assert round(rows[0].lower, 4) == 0.2366 and round(rows[0].upper, 4) == 0.7634
    assert rows[1].lower == 0.0 and round(rows[1].upper, 4) == 0.2775
    assert rows[2].p is None and rows[2].lower is None and rows[2].upper is None
