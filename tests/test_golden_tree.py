"""End to end on a small real log tree whose results were derived by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from envpulse.operators import usage
from envpulse.operators.packages import Allowlist, load_allowlist
from envpulse.plans import reports
from envpulse.plans.dump import scan_stats
from envpulse.plans.ingest import cleanup_packages, ingest_log_tree
from envpulse.schemas import SESSIONS
from envpulse.sources.log_tree import MissingLogRoot, read_log_tree
from envpulse.sources.specs import read_spec_files
from envpulse.sources.store import PACKAGES_TABLE, SESSIONS_TABLE, Store
from tests.conftest import rows_of, sort_key

# Invented log lines; line 3 of envA/alice is blank and line 4 is cut short.
ALICE = [
    '{"user":"alice","timestamp":"2024-01-07T01:00:00Z","pid":11,"sys_executable":"/opt/envA/bin/python",'
    '"sys_prefix":"/opt/envA","packages":["numpy","numpy.linalg","os","_ssl","requests","requests.adapters"]}',
    '{"user":"alice","timestamp":"2024-01-08T09:30:00+11:00","pid":12,"packages":["numpy","access_moppy"]}',
    "",
    '{"user":"alice","timestamp":',
    '{"timestamp":"2024-01-08T00:00:00Z","packages":[" xarray.core ",7,null,"","sklearn"]}',
    '{"user":"bob","timestamp":"2024-01-07T12:00:00","packages":["ilamb"]}',
]
BOB = [
    '{"user":"","timestamp":"2024-01-07T13:00:00Z","packages":["numpy"]}',
    '{"user":"bob","timestamp":"2024-02-01","packages":"numpy"}',
    '{"user":"bob","packages":["numpy"]}',
    '{"user":"bob","timestamp":"yesterday","packages":["numpy"]}',
]
ALICE_1 = ['{"user":"alice","timestamp":"2024-01-07T05:00:00Z","packages":["esmvalcore.preprocessor","NumPy"]}']
SPECS = ["dependencies:", "- numpy>2.0", "- xarray==1.0   # pinned", "- chan::access-moppy==1.0b",
         "- scikit-learn==1.*", "- ilamb", "- esmvalcore=2.*", "## - requests"]

HASHES = {
    ("2024-01-07", "envA", "alice"): "3950cc48a62fa2cd4bd9a7eeeffd1b6cd496814b69dd804494d64038a1182618",
    ("2024-01-08", "envA", "alice"): "399130b5d026f24b204d48b3fe1cb40138dbdabadbc96149485e05b5908f4696",
    ("2024-01-07", "envA", "bob"): "cf795920807cfe8d6a5096a31f950284d2ab432dfa0621aad562f5c0baca8e1e",
    ("2024-02-01", "envA", "bob"): "90dd558335666ed21988ebb0b175fd20a18c9c73b5255225221d757ef7401342",
    ("2024-01-07", "envA-1", "alice"): "869c67351648564d4b07e49baaa2bb6eaac333c0592420fbaa4f23ab070c8860",
}
SOURCE_DIR = {("2024-01-07", "envA", "alice"): "envA/alice", ("2024-01-08", "envA", "alice"): "envA/alice",
              ("2024-01-07", "envA", "bob"): "envA/alice", ("2024-02-01", "envA", "bob"): "envA/bob",
              ("2024-01-07", "envA-1", "alice"): "envA-1/alice"}
PACKAGES = {("2024-01-07", "envA", "alice"): {"access_moppy", "numpy"}, ("2024-01-08", "envA", "alice"): {"xarray"},
            ("2024-01-07", "envA", "bob"): {"ilamb", "numpy"}, ("2024-01-07", "envA-1", "alice"): {"esmvalcore"}}


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))


@pytest.fixture()
def tree_root(tmp_path):
    root = tmp_path / "logs"
    _write(root / "envA" / "alice" / "imports.jsonl", ALICE)
    _write(root / "envA" / "bob" / "imports.jsonl", BOB)
    _write(root / "envA-1" / "alice" / "imports.jsonl", ALICE_1)
    _write(root / "envA" / "imports.jsonl", ALICE[:1])          # wrong depth: ignored
    _write(root / "envA" / "carol" / "imports.jsonl.1", ALICE[:1])  # rotated: ignored
    _write(root / "envA" / "dave" / "imports.jsonl" / "part-0", ALICE[:1])  # a folder: ignored
    _write(tmp_path / "tracked.txt", SPECS)
    return tmp_path


def _allow(spark, base):
    return Allowlist(load_allowlist(read_spec_files(spark, [str(base / "tracked.txt")])))


def test_allowlist(spark, tree_root):
    names = sorted(r[0] for r in _allow(spark, tree_root).names.collect())
    assert names == sorted("numpy xarray access-moppy access_moppy scikit-learn scikit_learn ilamb esmvalcore".split())


def test_scan_and_line_numbers(spark, tree_root):
    tree = read_log_tree(spark, str(tree_root / "logs"))
    assert rows_of(scan_stats(tree)) == [(3, 9, 1)]
    scan = tree.scan().where(F.col("source_file").endswith("envA/alice/imports.jsonl"))
    assert sorted(r[0] for r in scan.select("source_line").collect()) == [1, 2, 3, 4, 5, 6]
    first = tree.first_files(1).files().select("path").collect()
    assert [r[0] for r in first] == ["envA/alice/imports.jsonl"]
    ranked = [r[0] for r in tree.ranked_files().orderBy("file_rank").select("path").collect()]
    assert ranked == ["envA/alice/imports.jsonl", "envA/bob/imports.jsonl", "envA-1/alice/imports.jsonl"]


def test_missing_root(spark, tmp_path):
    with pytest.raises(MissingLogRoot):
        read_log_tree(spark, str(tmp_path / "absent"))
    empty = read_log_tree(spark, str(tmp_path / "absent"), allow_missing=True)
    assert empty.scan().count() == 0 and empty.files().count() == 0
    (tmp_path / "bare" / "envA").mkdir(parents=True)
    bare = read_log_tree(spark, str(tmp_path / "bare"))
    assert bare.scan().count() == 0 and bare.files().count() == 0


def test_ingest_and_rerun(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    tree = read_log_tree(spark, str(tree_root / "logs"))
    allow = _allow(spark, tree_root)
    first = ingest_log_tree(store, tree, allow)
    summary = first.summary(spark).collect()[0].asDict()
    assert summary == dict(rows_in_file=9, rows_parsed=7, bad_rows=2, packages_inserted=7,
                           packages_skipped_untracked=4, packages_deleted_existing=0,
                           tracked_packages_count=8, mode="users_only")
    root = str(tree_root / "logs")
    sessions = {r.event_hash: r for r in store.sessions().collect()}
    assert set(sessions) == set(HASHES.values())
    for key, digest in HASHES.items():
        row = sessions[digest]
        assert row.event_time == dt.datetime.fromisoformat(key[0])
        assert (row.env_name, row.user_id) == key[1:]
        assert row.source_file == f"{root}/{SOURCE_DIR[key]}/imports.jsonl"
        assert row.pid is None and row.source_line is None
    pairs = {(r.event_hash, r.package_name) for r in store.packages().collect()}
    assert pairs == {(HASHES[k], p) for k, names in PACKAGES.items() for p in names}

    before = (store.sessions().count(), store.packages().count(), store.runs().count())
    second = ingest_log_tree(store, tree, allow)
    assert second.summary(spark).collect()[0].asDict() == summary
    assert (store.sessions().count(), store.packages().count(), store.runs().count()) == (
        before[0], before[1], before[2] + 1)
    assert second.sessions_added.count() == 0 and second.packages_added.count() == 0


def test_views_and_reports(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    ingest_log_tree(store, read_log_tree(spark, str(tree_root / "logs")), _allow(spark, tree_root))
    s, p = store.sessions(), store.packages()
    d = lambda text: dt.datetime.fromisoformat(text)
    assert sorted(rows_of(usage.daily_usage(s))) == [
        (d("2024-01-07"), "envA", 2, 2), (d("2024-01-07"), "envA-1", 1, 1),
        (d("2024-01-08"), "envA", 1, 1), (d("2024-02-01"), "envA", 1, 1)]
    day = dt.date.fromisoformat
    assert sorted(rows_of(usage.usage(s, "week"))) == [
        (day("2024-01-01"), "envA", 2, 2), (day("2024-01-01"), "envA-1", 1, 1),
        (day("2024-01-08"), "envA", 1, 1), (day("2024-01-29"), "envA", 1, 1)]
    assert sorted(rows_of(usage.usage(s, "month"))) == [
        (day("2024-01-01"), "envA", 3, 2), (day("2024-01-01"), "envA-1", 1, 1), (day("2024-02-01"), "envA", 1, 1)]
    assert sorted(rows_of(usage.usage(s, "month", by_env=False))) == [(day("2024-01-01"), 4, 2), (day("2024-02-01"), 1, 1)]
    assert rows_of(reports.all_packages_by_env(s, p)) == [
        ("envA", "numpy", 2, 1), ("envA", "access_moppy", 1, 2), ("envA", "ilamb", 1, 3),
        ("envA", "xarray", 1, 4), ("envA-1", "esmvalcore", 1, 1)]
    assert rows_of(reports.top_users(s, p)) == [("alice", 3, 4, d("2024-01-08")), ("bob", 2, 2, d("2024-02-01"))]
    assert rows_of(reports.top_users(s, p, "2024-01-07 12:00:00", "2024-02-01 00:00:00")) == [
        ("alice", 1, 1, d("2024-01-08")), ("bob", 1, 0, d("2024-02-01"))]
    assert rows_of(reports.unique_users_by_env(s)) == [("envA", 2), ("envA-1", 1)]
    watched = ["access_moppy", "esmvaltool", "esmvalcore", "ilamb"]
    assert rows_of(reports.key_package_usage(s, p, watched)) == [
        (d("2024-01-07"), "access_moppy", 1), (d("2024-01-07"), "esmvalcore", 1), (d("2024-01-07"), "ilamb", 1)]
    assert sorted(rows_of(reports.key_package_totals(s, p, watched))) == [
        ("envA", "access_moppy", 1, 1), ("envA", "ilamb", 1, 1), ("envA-1", "esmvalcore", 1, 1)]
    assert rows_of(reports.total_users(s)) == [(2,)]
    assert rows_of(reports.list_envs(s)) == [("envA",), ("envA-1",)]
    assert rows_of(reports.total_users(s, "2030-01-01 00:00:00", "2030-02-01 00:00:00")) == [(0,)]


def test_cleanup_after_unfiltered_ingest(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    tree = read_log_tree(spark, str(tree_root / "logs"))
    ingest_log_tree(store, tree, Allowlist(None))
    assert store.packages().count() == 9
    deleted = cleanup_packages(store, _allow(spark, tree_root))
    assert deleted.count() == 3 and store.packages().count() == 6 and store.sessions().count() == 5
    filtered = Store.create(spark, str(tree_root / "store2"))
    ingest_log_tree(filtered, tree, _allow(spark, tree_root))
    assert sorted(rows_of(store.packages().select("event_hash", "package_name"))) == \
        sorted(rows_of(filtered.packages().select("event_hash", "package_name")))


def test_late_package_for_stored_session(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    allow = _allow(spark, tree_root)
    ingest_log_tree(store, read_log_tree(spark, str(tree_root / "logs")), allow)
    late = tree_root / "logs" / "envA" / "bob" / "imports.jsonl"
    late.write_text(late.read_text() + json.dumps(
        {"user": "bob", "timestamp": "2024-02-01T08:00:00Z", "packages": ["xarray"]}) + "\n")
    again = ingest_log_tree(store, read_log_tree(spark, str(tree_root / "logs")), allow)
    assert again.sessions_added.count() == 0
    assert rows_of(again.packages_added.select("event_hash", "package_name")) == [
        (HASHES[("2024-02-01", "envA", "bob")], "xarray")]


def test_fingerprints_and_rank_gaps(spark):
    t = dt.datetime(2024, 1, 7)
    now = dt.datetime(2024, 2, 1)
    rows = [("h1", t, "envA", "u", 1, None, None, None, None, now),
            ("h2", t, "envA", "u", 1, None, None, None, None, now),
            ("h3", t, "envA", "u", 2, None, None, None, None, now)]
    s = spark.createDataFrame(rows, SESSIONS)
    assert rows_of(usage.daily_usage(s)) == [(t, "envA", 2, 1)]
    assert rows_of(reports.top_users(s, spark.createDataFrame([], "event_hash string, package_name string"))) == [
        ("u", 3, 0, t)]
    p = spark.createDataFrame([("h1", "_x"), ("h2", "_x"), ("h3", "_x"), ("h1", "numpy"), ("h2", "numpy")],
                              "event_hash string, package_name string")
    assert rows_of(reports.all_packages_by_env(s, p)) == [("envA", "numpy", 2, 2)]


def test_drop_files_round_trip(spark, tree_root):
    from envpulse.operators.events import flatten_log_events, read_flat_events
    from envpulse.plans.dump import latest_dump, write_events
    from envpulse.sources.drops import read_drop_files

    tree = read_log_tree(spark, str(tree_root / "logs"))
    written = str(tree_root / "dump")
    events = flatten_log_events(tree.scan())
    write_events(events.limit(2), written)
    write_events(events, written)  # replaces the first dump
    back = read_flat_events(read_drop_files(spark, latest_dump(spark, written)))
    cols = ["env_name", "user_id", "timestamp", "pid", "sys_executable", "sys_prefix", "packages",
            "source_file", "source_line"]
    assert sorted(rows_of(back.select(*cols)), key=sort_key) == sorted(rows_of(events.select(*cols)), key=sort_key)
    assert back.select("drop_file", "line_no").distinct().count() == 9


def test_store_compaction_keeps_rows(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    tree = read_log_tree(spark, str(tree_root / "logs"))
    allow = _allow(spark, tree_root)
    ingest_log_tree(store, tree, allow)
    ingest_log_tree(store, tree, allow)
    before = sorted(rows_of(store.packages()), key=sort_key)
    files = len(store.packages().inputFiles())
    assert store.compact("session_packages", max_files=files) == []
    for k, month in enumerate(["2024-01", "2024-01", "2024-01", "2023-12"]):
        store.append("session_packages", spark.createDataFrame([(f"h{k}", "numpy", None, month)], "event_hash string, package_name string, inserted_at timestamp, month string"))
    before = sorted(rows_of(store.packages()), key=sort_key)
    untouched = set(store.read("session_packages", ["2023-12"]).inputFiles())
    assert store.compact("session_packages", max_files=2) == ["2024-01"]
    assert len(store.read("session_packages", ["2024-01"]).inputFiles()) == 1
    assert untouched and untouched < set(store.packages().inputFiles())
    assert sorted(rows_of(store.packages()), key=sort_key) == before


def test_awkward_folder_names(spark, tmp_path):
    root = tmp_path / "logs"
    names = ["ml+gpu", "my env", "_hidden", "océan", ".dot", "ocean", "ocean-1"]
    for i, env in enumerate(names):
        _write(root / env / f"u{i}" / "imports.jsonl",
               [json.dumps({"user": f"u{i}", "timestamp": "2024-01-07T01:00:00Z", "packages": ["numpy"]})])
    tree = read_log_tree(spark, str(root))
    got = sorted(rows_of(tree.scan().select("source_file", "env_name", "path_user", "source_line")))
    want = sorted((f"{root}/{env}/u{i}/imports.jsonl", env, f"u{i}", 1) for i, env in enumerate(names))
    assert got == want
    ranked = [r[0] for r in tree.ranked_files().orderBy("file_rank").select("env_name").collect()]
    assert ranked.index("ocean") < ranked.index("ocean-1")
    assert rows_of(scan_stats(tree)) == [(len(names), len(names), 0)]


def test_readers_keep_the_files_they_saw(spark, tree_root):
    store = Store.create(spark, str(tree_root / "store"))
    tree = read_log_tree(spark, str(tree_root / "logs"))
    ingest_log_tree(store, tree, Allowlist(None))
    reader = store.packages()
    before = sorted(rows_of(reader), key=sort_key)
    cleanup_packages(store, _allow(spark, tree_root)).count()
    assert sorted(rows_of(reader), key=sort_key) == before
    assert store.packages().count() == 6


def test_retention_delete_cascades(spark, tree_root):
    from envpulse.operators.quality import store_constraint_violations
    from envpulse.plans.ingest import delete_sessions_before

    store = Store.create(spark, str(tree_root / "store"))
    ingest_log_tree(store, read_log_tree(spark, str(tree_root / "logs")), _allow(spark, tree_root))
    removed = sorted(rows_of(delete_sessions_before(store, "2024-01-08 00:00:00")))
    old = [k for k in PACKAGES if k[0] == "2024-01-07"]
    assert removed == sorted((HASHES[k], p) for k in old for p in PACKAGES[k])
    assert {r.event_hash for r in store.sessions().collect()} == {
        HASHES[("2024-01-08", "envA", "alice")], HASHES[("2024-02-01", "envA", "bob")]}
    assert rows_of(store.packages().select("package_name")) == [("xarray",)]
    assert store_constraint_violations(store.sessions(), store.packages()).count() == 0


def test_tree_on_another_file_system(spark, tree_root):
    """A mount that only Spark's file systems can open gives the local tree's rows."""
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.logs-test.link./in", f"file://{tree_root}/logs")
    local, mounted = read_log_tree(spark, str(tree_root / "logs")), read_log_tree(spark, "viewfs://logs-test/in")
    columns = ["source_line", "env_name", "path_user", "value"]
    want = sorted(rows_of(local.scan().select(*columns)), key=sort_key)
    assert want and sorted(rows_of(mounted.scan().select(*columns)), key=sort_key) == want
    assert sorted(rows_of(mounted.files().select("path"))) == sorted(rows_of(local.files().select("path")))


def test_streams_with_their_own_checkpoints_lose_nothing(spark, tmp_path):
    """A second stream, or one whose checkpoint was lost, numbers its batches from 0 again."""

    from envpulse.streaming.drops import read_drop_stream
    from envpulse.streaming.ingest import ingest_stream

    def drop(folder, user):
        # An event made up for the test.
        event = {"env_name": "ocean", "user_id": user, "timestamp": "2024-05-01T10:00:00Z", "packages": ["numpy"], "source_file": f"/logs/ocean/{user}/imports.jsonl"}
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"{user}.ndjson").write_text(json.dumps(event) + "\n")


    store, allow = Store.create(spark, str(tmp_path / "store")), Allowlist(spark.createDataFrame([("numpy",)], "package_name string"))
    run = lambda folder, checkpoint: ingest_stream(store, read_drop_stream(spark, str(tmp_path / folder), 1), str(tmp_path / checkpoint), allow).awaitTermination()
    drop("one", "ada")
    drop("two", "bo")
    run("one", "checkpoint-one")
    run("two", "checkpoint-two")
    assert sorted(rows_of(store.sessions().select("user_id"))) == [("ada",), ("bo",)]
    assert store.runs().count() == 2
    drop("one", "cy")
    run("one", "checkpoint-new")
    assert sorted(rows_of(store.sessions().select("user_id"))) == [("ada",), ("bo",), ("cy",)]
    assert store.packages().count() == 3


def test_retention_survives_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    from envpulse.plans.ingest import delete_sessions_before

    store = Store.create(spark, str(tmp_path / "store"))
    at = [dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)]
    store.append(SESSIONS_TABLE, spark.createDataFrame([(f"h{k}", at[k], "e", "u", None, None, None, None, None, at[k]) for k in range(2)], store.sessions().schema))
    store.append(PACKAGES_TABLE, spark.createDataFrame([("h0", "numpy", at[0]), ("h1", "numpy", at[1]), ("h1", None, at[1])], store.packages().schema))
    replace = Store.replace

    def stopped(self, table, rows, months=None):
        if table == SESSIONS_TABLE:
            raise RuntimeError("stopped")
        return replace(self, table, rows, months)

    monkeypatch.setattr(Store, "replace", stopped)
    with pytest.raises(RuntimeError):
        delete_sessions_before(store, "2024-06-01")
    monkeypatch.setattr(Store, "replace", replace)
    delete_sessions_before(store, "2024-06-01")
    assert rows_of(store.sessions().select("event_hash")) == [("h1",)]
    assert {r[0] for r in rows_of(store.packages())} == {"h1"}
    # Without an allowlist a nameless row is neither private nor unlisted: it stays.
    nobody = Allowlist(spark.createDataFrame([], "package_name string"))
    assert cleanup_packages(store, nobody).count() == 0 and store.packages().count() == 2


def test_missing_root_report(spark, sf001):
    from envpulse.plans import jobs

    rows = {r.root: (r.refused, r.n_lines) for r in jobs.scan_missing_root(spark, sf001).collect()}
    assert rows["absent"] == (True, 0) and rows["absent, allowed"] == (False, 0)
    assert rows["present"][1] == jobs.scan_log_tree(spark, sf001).count() > 0
