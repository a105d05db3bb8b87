"""Uploads read and move no more of their input than they need.  Events and log lines are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from envpulse.operators.packages import Allowlist
from envpulse.plans import appended, ingest
from envpulse.plans.archive import archive_events
from envpulse.plans.ingest import upload_events
from envpulse.schemas import FLAT_EVENT, LOG_FILES, LOG_LINES
from envpulse.sources.log_tree import LogTree
from envpulse.sources.monthly import MonthlyTable
from envpulse.sources.store import Store


def _events(spark, *days):
    rows = [{"env_name": "ocean", "user_id": "ana", "timestamp": f"{day}T08:00:00", "packages": ["tidewatch"], "source_file": "a"} for day in days]
    return spark.createDataFrame([tuple(r.get(c) for c in FLAT_EVENT.fieldNames()) for r in rows], FLAT_EVENT)


def test_fields_that_are_not_stored_are_not_read(spark, tmp_path):
    events = _events(spark, "2024-05-01", "2024-05-02").withColumn("sys_prefix", F.raise_error(F.col("timestamp")).cast("string"))
    upload = upload_events(Store(spark, str(tmp_path)), events, ["source_line"], Allowlist(None), "test")
    assert (upload.rows_parsed, upload.sessions_added.count(), upload.packages_added.count()) == (2, 2, 2)


def test_only_archived_months_are_compared(spark, tmp_path):
    asked = []

    class Noted(MonthlyTable):
        def read(self, months=None, with_month=False):
            asked.append(months)
            return super().read(months, with_month)

    archive = Noted(spark, str(tmp_path), FLAT_EVENT)
    archive_events(_events(spark, "2024-05-01"), archive)
    assert asked == []
    archive_events(_events(spark, "2024-05-01", "2024-05-02", "2024-06-01", "2024-06-01"), archive)
    assert asked == [["2024-05"]]
    assert archive.read().count() == 3


def test_appended_lines_stay_where_they_are(spark, tmp_path, monkeypatch):
    plans = []
    flatten = appended.flatten_log_events
    monkeypatch.setattr(appended, "flatten_log_events", lambda scan: plans.append(scan._jdf.queryExecution().sparkPlan().toString()) or flatten(scan))
    path, line = "ocean/ana/imports.jsonl", json.dumps({"timestamp": "2024-05-01T08:00:00", "packages": []})
    tree = LogTree(spark.createDataFrame([(path, "file", None)], LOG_FILES), spark.createDataFrame([(path, k, line) for k in (1, 2)], LOG_LINES))
    read, upload = appended.ingest_appended_lines(Store(spark, f"{tmp_path}/store"), tree, Allowlist(None), f"{tmp_path}/progress")
    assert (read, upload.sessions_added.count()) == (2, 1)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_packages_of_a_session_are_stored_together(spark, tmp_path, monkeypatch):
    """Large uploads move a session's long key once for all its packages."""
    monkeypatch.setattr(ingest, "BATCH_KEYS_BROADCAST_LIMIT", 0)
    names = [f"tidewatch{k}" for k in range(30)]
    events = _events(spark, "2024-05-01", "2024-05-02").withColumn("packages", F.array(*map(F.lit, names)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = Store(spark, str(tmp_path))
        upload = upload_events(store, events, ["source_line"], Allowlist(None), "test")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = store.packages().withColumn("file", F.input_file_name()).groupBy("event_hash").agg(F.count_distinct("file"), F.count_distinct("package_name"), F.count(F.lit(1)))
    assert [tuple(r)[1:] for r in stored.collect()] == [(1, 30, 30)] * 2
    assert (upload.packages_inserted, upload.packages_added.count()) == (60, 60)
