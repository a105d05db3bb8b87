"""Edge cases of the parsing, naming and numbering rules on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from envpulse.functions.keys import session_key
from envpulse.functions.packages import spec_name, top_level_name
from envpulse.functions.timestamps import utc_day
from envpulse.operators.events import classify_lines, flatten_log_events
from envpulse.operators.ordering import global_row_number
from envpulse.operators.packages import load_allowlist, parse_package_specs
from envpulse.operators.quality import store_constraint_violations
from envpulse.schemas import SESSIONS
from envpulse.sources.log_tree import number_lines
from tests.conftest import rows_of


def _one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_json_line_kinds(spark):
    cases = {'{"a":1}': "event", '\ufeff {"a":1} ': "event", "": "blank", " \t": "blank",
             "{'a':1}": "bad", '{"a":1} junk': "bad", "{}{}": "bad", '{"a":NaN}': "bad", '{"a":Infinity}': "bad",
             "[1]": "bad", "7": "bad", "null": "bad", '"s"': "bad", '{"a":1}]': "bad", '{"a":1},0]': "bad",
             '{"a":1,"a":2}': "event", '{"user":"a"': "bad", "{}": "event"}
    df = classify_lines(_one_col(spark, list(cases), "text"), "text")
    assert {r.text: r.line_kind for r in df.collect()} == cases


def test_user_falls_back_to_folder_when_falsy(spark):
    # Invented log lines for the test.
    users = ['null', '""', '0', 'false', '[]', '{}', '0.0', '"Bob "', '5', 'true', '[1,2]']
    lines = [(f"/logs/e/u{i}/imports.jsonl", 1, "e", "dir", f'{{"user":{u},"timestamp":"2024-01-01"}}')
             for i, u in enumerate(users)] + [("/logs/e/x/imports.jsonl", 1, "e", "dir", '{"timestamp":"2024-01-01"}')]
    scan = spark.createDataFrame(lines, "source_file string, source_line int, env_name string, path_user string, value string")
    got = {r.source_file: r.user_id for r in flatten_log_events(scan).collect()}
    want = ["dir"] * 7 + ["Bob ", "5", "true", "[1,2]"]
    assert [got[f"/logs/e/u{i}/imports.jsonl"] for i in range(len(users))] == want
    assert got["/logs/e/x/imports.jsonl"] == "dir"


def test_timestamp_rules(spark):
    cases = {
        "2024-01-01": "2024-01-01", "2024-01-01T10": "2024-01-01", "2024-01-01 10:00:00": "2024-01-01",
        "2024-01-01T10:00:00+11": "2023-12-31", "2024-01-01T10:00:00+1100": "2023-12-31",
        "20240101": "2024-01-01", "20240101T103000": "2024-01-01", "2024-W01-1": "2024-01-01",
        "2024-01-01T10:30Z": "2024-01-01", "2024-01-01T10:00:00,5": "2024-01-01",
        "2024-01-01T01:00:00+23:00": "2023-12-31", "2024-01-01T23:30:00-01:00": "2024-01-02",
        "  2024-03-10T00:00:00Z\n": "2024-03-10",
        "2024": None, "2024-01": None, "2024-1-1": None, "10:00:00": None, "2024-02-30": None,
        "2024-01-01T24:00:00": None, "1704067200": None, "now": None, "": None, "yesterday": None,
        "2024-01-01T10:00:60": None, "2021-W53": None, "2024-01-01T10:00:00+24:00": None,
        "2023-02-29": None, "2024-02-29": "2024-02-29",
    }
    df = _one_col(spark, list(cases)).select("x", utc_day(F.col("x")).alias("d"))
    got = {r.x: (r.d.isoformat() if r.d else None) for r in df.collect()}
    assert got == cases


def test_session_key_example(spark):
    df = spark.createDataFrame([("envA", "josé")], "e string, u string")
    key = df.select(session_key(F.lit(dt.date(2024, 1, 7)), F.col("e"), F.col("u"))).first()[0]
    assert key == "03c6ec286e7f42764dcc4280bb2c72ca4b93fca758f7f3b9e878a7d2f027c4f5"


def test_package_names(spark):
    cases = {".foo": None, "__main__": None, "os.path": None, "distutils": None, "_x": None, "": None,
             "   ": None, "a._b": "a", "PIL.Image": "PIL", "ab . x": "ab ", " numpy ": "numpy", "NumPy": "NumPy",
             "telnetlib": None, "sklearn": "sklearn"}
    df = _one_col(spark, list(cases)).select("x", top_level_name(F.col("x")).alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases


def test_spec_lines(spark):
    cases = {"- ruamel.yaml": "ruamel.yaml", "- a::b::c": "b::c", "- pkg[x]>=1": "pkg[x]", "- pip:": None,
             "-": None, "# x": None, "- labs::a::b>=1": "a::b", "  -   Numpy  # c": "Numpy",
             "dependencies:": None, "- x~=1": "x", "- py-thing": "py-thing", "": None}
    df = _one_col(spark, list(cases)).select("x", spec_name(F.col("x")).alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases


def test_allowlist_aliases_and_empty(spark):
    specs = spark.createDataFrame(
        [("a.txt", 1, "- access-moppy"), ("a.txt", 2, "- ruamel.yaml"), ("a.txt", 3, "- _priv"),
         ("a.txt", 4, "- os"), ("c.txt", 1, "# only a comment"), ("c.txt", 2, "channels:")],
        "spec_file string, line_no int, text string")
    assert sorted(r[0] for r in load_allowlist(specs, ["a.txt"]).collect()) == ["access-moppy", "access_moppy", "ruamel"]
    assert load_allowlist(specs, ["c.txt"]).count() == 0
    assert parse_package_specs(specs).count() == 4


def test_constraint_violations(spark):
    t = dt.datetime(2024, 1, 1)
    s = spark.createDataFrame([("h1", t, "e", "u", None, None, None, None, None, t),
                               ("h1", t, "e", "u", None, None, None, None, None, t),
                               ("h2", None, "e", "u", None, None, None, None, None, t)], SESSIONS)
    p = spark.createDataFrame([("h1", "a", t), ("h1", "a", t), ("h9", "b", t), ("h2", None, t)],
                              "event_hash string, package_name string, inserted_at timestamp")
    got = sorted(rows_of(store_constraint_violations(s, p)), key=str)
    assert got == sorted([("duplicate_session", "env_sessions", "h1", None, 2),
                          ("null_required", "env_sessions", "h2", None, 1),
                          ("null_required", "session_packages", "h2", None, 1),
                          ("duplicate_package", "session_packages", "h1", "a", 2),
                          ("orphan_package", "session_packages", "h9", "b", 1)], key=str)


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = [r.row_number for r in global_row_number(df, [F.col("v")]).orderBy("v").collect()]
    assert got == list(range(1, 5001))


def test_line_numbers_across_file_splits(spark, tmp_path):
    lines = [f'{{"n":{i}}}' if i % 7 else "" for i in range(1, 40001)]
    path = tmp_path / "big.jsonl"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        raw = spark.read.text(str(path))
        assert raw.rdd.getNumPartitions() > 3
        df = raw.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("block_start"),
                        F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("text"))
        got = {r.line_no: r.text for r in number_lines(df, "f").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: t for i, t in enumerate(lines)}


def test_package_arrays(spark):
    from envpulse.operators.events import read_flat_events

    cases = {'{"packages":["a",null,"b"]}': ["a", None, "b"], '{"packages":[]}': [],
             '{"packages":[1,"x",true,{"k":1},[2],null]}': [None, "x", None, None, None, None],
             '{"packages":"numpy"}': [], '{"packages":{"a":1}}': [], '{"packages":[null]}': [None], "{}": [],
             '{"packages":["\\u00e9"," a.b "]}': ["é", " a.b "]}
    df = spark.createDataFrame([("d", i, t) for i, t in enumerate(cases)], "drop_file string, line_no int, text string")
    got = {r.line_no: r.packages for r in read_flat_events(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_usual_timestamps_have_the_day_of_the_full_rule(spark):
    from envpulse.functions.timestamps import utc_day, with_utc_day
    texts = [d + t + o for d in ("2024-05-01", "2024-02-30", "0001-01-01", "1582-10-10", "9999-12-31")
             for t in ("T00:30:00", " 23:30:00.5", "T24:00:00", "T08:00") for o in ("", "Z", "+05:30", "-17:30", "-23:59", "\n")]
    days = with_utc_day(spark.createDataFrame([(t,) for t in texts], "text string"), "text").withColumn("full", utc_day(F.col("text")))
    assert days.where("day is not null").count() > 40 and days.where("not (day <=> full)").count() == 0
