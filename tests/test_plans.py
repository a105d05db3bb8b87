"""Physical-plan properties: JVM-only evaluation, broadcast allowlist, pushed filters."""

from __future__ import annotations

import pytest

from envpulse.operators.packages import dedupe_packages, explode_packages
from envpulse.plans import jobs
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["event_days", "session_keys", "explode_packages", "dedupe_sessions",
                                  "dedupe_packages", "dump_log_tree", "file_quality_report", "top_users",
                                  "package_ranking_by_env", "untracked_package_counts"])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_allowlist_is_broadcast(spark):
    folder = str(data_root() / "sf0.001")
    pairs = dedupe_packages(explode_packages(jobs.keyed_events(spark, folder), ["drop_file", "line_no"]),
                            jobs.allowlist(spark, folder))
    assert "BroadcastHashJoin" in _plan(pairs) or "BroadcastExchange" in _plan(pairs)


def test_report_filters_reach_the_scan(spark):
    folder = str(data_root() / "sf0.001")
    plan = jobs.key_package_totals(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan or "event_time >=" in plan.replace("#", " ")
    assert "In(package_name" in plan or "package_name IN" in plan


def test_parse_runs_in_codegen(spark):
    df = jobs.event_days(spark, str(data_root() / "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "*(" in plan
