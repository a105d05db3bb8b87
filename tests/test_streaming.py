from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from envpulse.config import new_work_dir
from envpulse.plans import jobs
from envpulse.schemas import INPUT_TABLES
from envpulse.sources.tables import read_table
from envpulse.streaming import jobs as sj
from envpulse.streaming.drops import read_written_drops, write_drops
from envpulse.streaming.ingest import BATCH_INPUT_PREFIX, ingest_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_stream_equals_batch(spark, sf001):
    assert _same(sj.dedupe_stream_job(spark, sf001), jobs.dedupe_sessions(spark, sf001).drop("source_file"))


def test_watermarked_dedupe_is_a_subset(spark, sf001):
    got = sj.stream_watermarked_dedupe_job(spark, sf001)
    assert got.exceptAll(jobs.dedupe_sessions(spark, sf001).drop("source_file")).count() == 0
    assert got.groupBy("event_hash").count().where("count > 1").count() == 0


def test_stream_usage_equals_batch(spark, sf001):
    from envpulse.operators.usage import usage
    s = (jobs.dedupe_sessions(spark, sf001).withColumn("pid", F.lit(None).cast("long"))
         .withColumn("sys_executable", F.lit(None).cast("string")).withColumn("sys_prefix", F.lit(None).cast("string")))
    want = usage(s, "day")
    assert _same(sj.stream_usage_daily_job(spark, sf001).select(*want.columns), want)


def test_ingest_stream_restart_equals_batch(spark, sf001):
    drops = [r[0] for r in read_table(spark, sf001, "dump_lines").groupBy("drop_file")
             .agg(F.max("arrived_at").alias("a")).orderBy("a", "drop_file").collect()]
    half = len(drops) // 2
    lines = read_table(spark, sf001, "dump_lines")
    work = new_work_dir(spark, "stream-test")
    folder, ckpt = f"{work}/drops", f"{work}/ckpt"
    store = jobs.fresh_store(spark, sf001)
    base = store.sessions().select("event_hash")
    allow = jobs.allowlist(spark, sf001)
    write_drops(lines.where(F.col("drop_file").isin(drops[:half])), folder)
    ingest_stream(store, read_written_drops(spark, folder, 3), ckpt, allow, compact_every=2).awaitTermination()
    runs_after_first = store.runs().where(F.col("input_file").startswith(BATCH_INPUT_PREFIX)).count()
    write_drops(lines.where(F.col("drop_file").isin(drops[half:])), folder)
    ingest_stream(store, read_written_drops(spark, folder, 3), ckpt, allow).awaitTermination()
    added = store.sessions().join(base, "event_hash", "left_anti").select(*jobs.SESSION_COLUMNS)
    assert _same(added, jobs.append_sessions(spark, sf001))
    batch_pairs = jobs.append_packages(spark, sf001)
    assert _same(store.packages().select("event_hash", "package_name")
                 .exceptAll(read_table(spark, sf001, "session_packages").select("event_hash", "package_name")),
                 batch_pairs)
    runs = store.runs().where(F.col("input_file").startswith(BATCH_INPUT_PREFIX))
    assert runs.count() > runs_after_first > 0
    assert runs.select("input_file").distinct().count() == runs.count()


@pytest.mark.parametrize("job", ["dedupe_stream_job", "stream_usage_daily_job", "stream_watermarked_dedupe_job", "ingest_stream_job"])
def test_a_backlog_of_many_drops_takes_few_batches(spark, tmp_path, monkeypatch, job):
    """The drops and their users are made up for the test."""
    event = lambda k: json.dumps({"env_name": "ocean", "user_id": f"user{k}", "timestamp": "2024-05-01T08:00:00", "packages": []})
    lines = spark.createDataFrame([(f"drop{k:02}.ndjson", 1, event(k)) for k in range(60)], "drop_file string, line_no int, text string")
    lines.withColumn("arrived_at", F.lit("2024-05-02 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/dump_lines.parquet")
    for table in ("env_sessions", "session_packages", "ingest_runs"):
        spark.createDataFrame([], INPUT_TABLES[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame([("tracked.txt", 1, "- tidewatch")], INPUT_TABLES["package_specs"]).write.parquet(f"{tmp_path}/package_specs.parquet")
    monkeypatch.setattr(sj, "new_work_dir", lambda spark, label: f"{tmp_path}/{label}")
    found = getattr(sj, job)(spark, str(tmp_path))
    assert found.agg(F.sum("sessions") if "sessions" in found.columns else F.count("*")).first()[0] == 60
    batches = [p for p in (tmp_path / "stream" / "ckpt" / "commits").iterdir() if p.name.isdigit()]
    assert 1 < len(batches) <= 8


def test_a_small_stream_keeps_few_state_files(spark, tmp_path, monkeypatch):
    """The drops and their users are made up for the test."""
    event = lambda k: json.dumps({"env_name": "ocean", "user_id": f"user{k}", "timestamp": "2024-05-01T08:00:00", "packages": []})
    lines = spark.createDataFrame([(f"drop{k}.ndjson", 1, event(k)) for k in range(6)], "drop_file string, line_no int, text string")
    lines.withColumn("arrived_at", F.lit("2024-05-02 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/dump_lines.parquet")
    monkeypatch.setattr(sj, "new_work_dir", lambda spark, label: f"{tmp_path}/{label}")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        assert sj.dedupe_stream_job(spark, str(tmp_path)).count() == 6
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "stream" / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]) == cores
