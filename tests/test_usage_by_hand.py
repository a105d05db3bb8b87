"""Usage views over a few sessions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from envpulse.operators import usage
from envpulse.plans import reports
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def store(spark):
    """Monday 2024-01-29 to Thursday 2024-02-01, made up: Ada works in two environments, Bo in one."""
    def session(key, day, env, user, pid=None):
        return key, dt.datetime(2024, *day), env, user, pid, None, None

    sessions = spark.createDataFrame([
        session("a", (1, 29, 9), "ocean", "ada"), session("b", (1, 29, 17), "ocean", "ada"), session("c", (1, 29, 9), "ocean", "ada", 7),
        session("d", (1, 30), "ocean", "bo"), session("e", (2, 1), "ocean", "ada"), session("f", (2, 1), "sky", "ada"),
    ], "event_hash string, event_time timestamp, env_name string, user_id string, pid bigint, sys_executable string, sys_prefix string")
    packages = spark.createDataFrame([("a", "seamap"), ("b", "seamap"), ("d", "seamap"), ("d", "tidewatch"), ("e", "_core"), ("e", "tidewatch"), ("f", "seamap")],
                                     "event_hash string, package_name string")
    return sessions, packages


def test_periods(store):
    sessions, _ = store
    day = dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2024, 2, 1)
    # Two sessions of one process on one day are one; another process is another.
    assert sorted(rows_of(usage.usage(sessions, "day"))) == [(day[0], "ocean", 2, 1), (day[1], "ocean", 1, 1), (day[2], "ocean", 1, 1), (day[2], "sky", 1, 1)]
    assert sorted(rows_of(usage.usage(sessions, "week"))) == [(day[0], "ocean", 4, 2), (day[0], "sky", 1, 1)]
    assert sorted(rows_of(usage.usage(sessions, "month"))) == [(dt.date(2024, 1, 1), "ocean", 3, 2), (day[2], "ocean", 1, 1), (day[2], "sky", 1, 1)]
    assert sorted(rows_of(usage.usage(sessions, "day", by_env=False))) == [(day[0], 2, 1), (day[1], 1, 1), (day[2], 2, 1)]
    assert rows_of(usage.usage(sessions, "week", by_env=False)) == [(day[0], 5, 2)]
    assert sorted(rows_of(usage.usage(sessions, "month", by_env=False))) == [(dt.date(2024, 1, 1), 3, 2), (day[2], 2, 1)]
    assert sorted(rows_of(usage.daily_usage(sessions)))[0] == (dt.datetime(2024, 1, 29), "ocean", 2, 1)


def test_packages(store):
    first, second, last = dt.datetime(2024, 1, 29), dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 1)
    assert sorted(rows_of(usage.package_daily_usage(*store))) == [
        (first, "ocean", "seamap", 2, 1), (second, "ocean", "seamap", 1, 1), (second, "ocean", "tidewatch", 1, 1),
        (last, "ocean", "_core", 1, 1), (last, "ocean", "tidewatch", 1, 1), (last, "sky", "seamap", 1, 1)]
    assert sorted(rows_of(usage.package_ranking_by_env(*store))) == [("ocean", "_core", 1, 3), ("ocean", "seamap", 3, 1), ("ocean", "tidewatch", 2, 2), ("sky", "seamap", 1, 1)]
    assert rows_of(reports.all_packages_by_env(*store)) == [("ocean", "seamap", 3, 1), ("ocean", "tidewatch", 2, 2), ("sky", "seamap", 1, 1)]
    watched = ["seamap"]
    assert rows_of(reports.key_package_usage(*store, watched)) == [(first, "seamap", 1), (second, "seamap", 1), (last, "seamap", 1)]
    assert sorted(rows_of(reports.key_package_totals(*store, watched))) == [("ocean", "seamap", 2, 3), ("sky", "seamap", 1, 1)]
