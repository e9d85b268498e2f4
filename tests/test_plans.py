"""Physical-plan checks: reports stay in the JVM and scans are pruned."""

import contextlib
import inspect
import io

import pytest

from gamepulse.jobs import reports

JOBS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    # These two work on small tables in Python: a fitted model, and draws from counted amounts.
    and name not in ("churn_propensity", "campaign_differences")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parameter_slots_are_pruned(spark, small_dir):
    plan = _formatted(reports.ad_funnel(spark, small_dir))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "string_value" in schema
    for slot in ("int_value", "float_value", "double_value", "user_properties", "geo", "device"):
        assert slot not in schema


def test_window_scan_pushes_shard_filter(spark, small_dir):
    plan = _plan(reports.load_events_window(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,20250910)" in plan
