"""Uploads read only the months of their events, and find keys loaded from elsewhere.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from envpulse.functions.keys import session_key
from envpulse.operators.packages import Allowlist
from envpulse.plans import ingest
from envpulse.sources.monthly import MonthlyTable
from envpulse.sources.store import LOADED, PACKAGES_TABLE, SESSIONS_TABLE, Store
from envpulse.schemas import FLAT_EVENT
from pyspark.sql import functions as F
from tests.conftest import rows_of


def _events(spark, *rows):
    return spark.createDataFrame([("ocean", user, time, None, None, None, ["numpy", name], "f", k) for k, (user, time, name) in enumerate(rows)], FLAT_EVENT)


def _upload(store, events):
    return ingest.upload_events(store, events, ["source_line"], Allowlist(None), "test")


def _key(spark, day, user):
    return spark.range(1).select(session_key(F.lit(day).cast("date"), F.lit("ocean"), F.lit(user))).first()[0]


def test_an_upload_reads_its_own_months(spark, tmp_path, monkeypatch):
    store = Store.create(spark, str(tmp_path / "store"))
    _upload(store, _events(spark, ("ada", "2024-01-05", "dask"), ("ada", "2024-02-05", "dask"), ("bo", "2024-03-05", "dask")))
    read, seen = MonthlyTable.read, []

    def watched(self, *args, **kwargs):
        rows = read(self, *args, **kwargs)
        if not self.path.endswith("ingest_runs"):
            seen.extend(re.findall("month=([^/]+)", " ".join(rows.inputFiles())))
        return rows

    monkeypatch.setattr(MonthlyTable, "read", watched)
    result = _upload(store, _events(spark, ("ada", "2024-02-05", "xarray"), ("cy", "2024-02-06", "dask")))
    assert set(seen) == {"2024-02"}
    assert rows_of(result.sessions_added.select("user_id")) == [("cy",)]
    assert sorted(rows_of(result.packages_added.select("package_name"))) == [("dask",), ("numpy",), ("xarray",)]


def test_keys_loaded_from_elsewhere_are_found(spark, tmp_path):
    """A loaded session holds the key of another day; its packages lie with it."""
    store, taken = Store.create(spark, str(tmp_path / "store")), _key(spark, "2024-05-01", "ada")
    time = dt.datetime(2023, 7, 1, 9, 30)
    store.append(SESSIONS_TABLE, spark.createDataFrame([(taken, time, "reef", "eve", 7, None, None, None, None, time)], store.sessions().schema))
    store.append(PACKAGES_TABLE, spark.createDataFrame([(taken, "numpy", time)], store.packages().schema))
    assert set(store.tables[SESSIONS_TABLE].versions()) == set(store.tables[PACKAGES_TABLE].versions()) == {LOADED}
    result = _upload(store, _events(spark, ("ada", "2024-05-01", "dask")))
    assert result.sessions_added.count() == 0
    assert rows_of(result.packages_added.select("event_hash", "package_name")) == [(taken, "dask")]
    assert _upload(store, _events(spark, ("ada", "2024-05-01", "dask"))).packages_added.count() == 0
    assert set(store.tables[PACKAGES_TABLE].versions()) == {LOADED}


def test_a_stopped_rewrite_changes_nothing(spark, tmp_path, monkeypatch):
    table = MonthlyTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    rows = lambda *ids: spark.createDataFrame([(i, f"2024-0{i}") for i in ids], "id long, month string")
    table.append(rows(1, 2))
    with monkeypatch.context() as m:
        m.setattr(MonthlyTable, "_finish", lambda *_: None)
        table.replace(rows(1, 3))
    assert sorted(rows_of(table.read())) == [(1,), (2,)]
    table.append(rows(3))
    table.replace(rows(2).where("id > 5"), ["2024-02"])
    assert sorted(rows_of(table.read())) == [(1,), (3,)]
    assert table.versions() == {"2024-01": 1, "2024-02": 2, "2024-03": 2}
