"""Generated cases and whole-pipeline properties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from envpulse.config import new_work_dir
from envpulse.operators.events import read_flat_events
from envpulse.plans import jobs
from envpulse.plans.ingest import upload_events
from envpulse.operators.quality import store_constraint_violations
from envpulse.sources.store import store_over_tables
from envpulse.sources.tables import read_table
from tests.conftest import data_root, rows_of

SEED = 20240107


def _timestamp_cases(n: int) -> list[str]:
    rnd = random.Random(SEED)
    two = lambda lo, hi: f"{rnd.randint(lo, hi):02d}"
    out = []
    for _ in range(n):
        y = f"{rnd.choice([1, 1999, 2023, 2024, 2025, 9999]):04d}"
        date = rnd.choice([
            f"{y}-{two(0, 13)}-{two(0, 32)}", f"{y}{two(1, 12)}{two(1, 31)}",
            f"{y}-W{two(0, 54)}", f"{y}-W{two(1, 53)}-{rnd.randint(0, 8)}", f"{y}-{two(1, 12)}", y])
        time = rnd.choice(["", f"{two(0, 25)}", f"{two(0, 24)}:{two(0, 60)}", f"{two(0, 23)}:{two(0, 59)}:{two(0, 61)}",
                           f"{two(0, 23)}{two(0, 59)}{two(0, 59)}", f"{two(0, 23)}:{two(0, 59)}:{two(0, 59)}.{rnd.randint(0, 10**7)}",
                           f"{two(0, 23)}{two(0, 59)}"])
        offset = rnd.choice(["", "Z", f"+{two(0, 25)}", f"-{two(0, 23)}:{two(0, 59)}", f"+{two(0, 23)}{two(0, 59)}",
                             f"-{two(0, 23)}:{two(0, 59)}:{two(0, 59)}", "+1", "z"])
        sep = rnd.choice(["T", " ", "x", "T", ""])
        text = date + (sep + time + offset if time else rnd.choice(["", offset]))
        out.append(rnd.choice(["", " ", "\t"]) + text + rnd.choice(["", " ", "\n"]))
    return out


def _json_cases(n: int) -> list[str]:
    rnd = random.Random(SEED + 1)
    atoms = ['1', '-0.5', '1e3', '"a"', '"\\u00e9"', 'true', 'null', '[]', '{}', '[1,"x"]', '{"k":[1,{}]}',
             'NaN', "'q'", '"\\u0000"', '01', '1.', '"unterminated']
    out = []
    for _ in range(n):
        obj = "{" + ",".join(f'"{rnd.choice("abcd")}":{rnd.choice(atoms)}' for _ in range(rnd.randint(0, 4))) + "}"
        text = rnd.choice([obj, obj, obj, rnd.choice(atoms), obj + obj, obj + " junk", obj + "]", "[" + obj + "]",
                           obj[:-1], obj + "," + rnd.choice(atoms) + "]", " " + obj + "\t", "﻿" + obj, ""])
        out.append(text)
    return out


def test_split_upload_equals_whole(spark):
    folder = str(data_root() / "sf0.01")
    lines = read_table(spark, folder, "dump_lines")
    drops = sorted(r[0] for r in lines.select("drop_file").distinct().collect())
    allow = jobs.allowlist(spark, folder)
    whole = store_over_tables(spark, new_work_dir(spark, "whole"), folder)
    upload_events(whole, read_flat_events(lines), ["drop_file", "line_no"], allow, "all")
    split = store_over_tables(spark, new_work_dir(spark, "split"), folder)
    for part in (drops[: len(drops) // 2], drops[len(drops) // 2:]):
        chunk = lines.where(F.col("drop_file").isin(part))
        upload_events(split, read_flat_events(chunk), ["drop_file", "line_no"], allow, "part")
    cols = ["event_hash", "event_time", "env_name", "user_id"]
    assert sorted(rows_of(whole.sessions().select(*cols))) == sorted(rows_of(split.sessions().select(*cols)))
    pair = ["event_hash", "package_name"]
    assert sorted(rows_of(whole.packages().select(*pair))) == sorted(rows_of(split.packages().select(*pair)))
    before = rows_of(store_constraint_violations(read_table(spark, folder, "env_sessions"),
                                                 read_table(spark, folder, "session_packages")))
    after = rows_of(store_constraint_violations(whole.sessions(), whole.packages()))
    assert sorted(after, key=str) == sorted(before, key=str)


def test_reliable_upload_equals_persisted(spark):
    folder = str(data_root() / "sf0.001")
    lines = read_table(spark, folder, "dump_lines")
    allow = jobs.allowlist(spark, folder)
    a = store_over_tables(spark, new_work_dir(spark, "a"), folder)
    b = store_over_tables(spark, new_work_dir(spark, "b"), folder)
    ra = upload_events(a, read_flat_events(lines), ["drop_file", "line_no"], allow, "x")
    rb = upload_events(b, read_flat_events(lines), ["drop_file", "line_no"], allow, "x", reliable=True)
    assert rows_of(ra.summary(spark)) == rows_of(rb.summary(spark))
    assert sorted(rows_of(a.packages().select("event_hash", "package_name"))) == \
        sorted(rows_of(b.packages().select("event_hash", "package_name")))
