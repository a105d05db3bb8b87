"""The comparison of the store with all raw input."""

from __future__ import annotations

import datetime as dt

from envpulse.operators.packages import Allowlist
from envpulse.plans.completeness import store_completeness


def test_events_are_read_once(spark):
    day, month = dt.date(2024, 5, 3), dt.date(2024, 5, 1)
    events = [("a", day, "ocean", ["tidewatch", "os", "other"]), ("b", day, "ocean", []), ("c", day, "ocean", None), ("c", day, "ocean", ["other"])]
    read = spark.sparkContext.accumulator(0)

    def counted(event):
        read.add(1)
        return event

    keyed = spark.createDataFrame(spark.sparkContext.parallelize(events, 2).map(counted), "event_hash string, day date, env_name string, packages array<string>")
    sessions = spark.createDataFrame([("a", dt.datetime(2024, 5, 3), "ocean"), ("z", dt.datetime(2024, 5, 4), "ocean")], "event_hash string, event_time timestamp, env_name string")
    packages = spark.createDataFrame([("a", "unlisted")], "event_hash string, package_name string")
    allowlist = Allowlist(spark.createDataFrame([("tidewatch",), ("os",)], "package_name string"))
    found = store_completeness(keyed, sessions, packages, allowlist).collect()
    assert [tuple(r) for r in found] == [(month, "ocean", 3, 2, 1, 1, 1)]
    assert read.value == len(events)
