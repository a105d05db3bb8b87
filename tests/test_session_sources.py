from __future__ import annotations

from envpulse.operators.packages import Allowlist, package_occurrences, untracked_package_counts
from envpulse.operators.sessions import trace_sources
from envpulse.plans import jobs


def test_origins_of_an_event(spark):
    keyed = spark.createDataFrame([("k", "/logs/a", "d1"), ("k", None, "d1"), ("m", "", "d2")], "event_hash string, source_file string, drop_file string")
    got = trace_sources(keyed, ["source_file", "drop_file"]).collect()
    assert sorted(map(tuple, got)) == [("k", "drop", "d1"), ("k", "drop", "d1"), ("k", "log_file", "/logs/a"), ("m", "drop", "d2"), ("m", "log_file", "")]


def test_stored_sessions_lead_to_their_drops_and_files(spark, odd):
    stored = {r.event_hash for r in jobs.dedupe_sessions(spark, odd).collect()} & {r.event_hash for r in jobs._sessions(spark, odd).collect()}
    keyed = jobs.keyed_events(spark, odd).select("event_hash", "source_file", "drop_file").collect()
    want = {(r.event_hash, kind, source) for r in keyed if r.event_hash in stored
            for kind, source in (("log_file", r.source_file), ("drop", r.drop_file)) if source is not None}
    got = [tuple(r) for r in jobs.session_sources(spark, odd).collect()]
    assert len(got) == len(set(got)) and want <= set(got)
    assert all(kind == "log_file" and source.startswith("/logs/") for _, kind, source in set(got) - want)


def test_repeated_names_of_an_event_are_marked_and_counted(spark):
    events = spark.createDataFrame([(1, "k", ["b.x", "a", "b", None, "os", "_p"]), (2, "k", ["b"]), (3, "m", []), (4, "m", None)], "line_no int, event_hash string, packages array<string>")
    allowed = Allowlist(spark.createDataFrame([("a",)], "package_name string"))
    got = package_occurrences(events, ["line_no"], allowed).select("line_no", "package_name", "first_in_event", "allowed")
    assert sorted(map(tuple, got.collect())) == [(1, "a", True, True), (1, "b", False, False), (1, "b", True, False), (2, "b", True, False)]
    assert [tuple(r) for r in untracked_package_counts(events, ["line_no"], allowed).collect()] == [("b", 3, 2)]
