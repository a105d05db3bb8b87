"""Streams take drops as they arrived, and lines are numbered where they are read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from envpulse.sources.drops import read_drop_files
from envpulse.streaming.drops import read_written_drops, write_drops


def test_drops_come_in_the_order_of_arrival(spark, tmp_path):
    at = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in range(400)]
    names = {"z 1.ndjson": at[0], "m.ndjson": at[30], "a+b.ndjson": at[399], "c.ndjson": at[30], "b=%.ndjson": at[200]}
    lines = spark.createDataFrame([(n, k, f"{n} {k}", t) for n, t in sorted(names.items()) for k in (1, 2)], "drop_file string, line_no int, text string, arrived_at timestamp")
    later = lines.where("drop_file in ('a+b.ndjson', 'b=%.ndjson')")
    seen = []

    def note(batch, number):
        seen.append([r[0] for r in batch.select("drop_file").distinct().collect()])

    for part in (lines.join(later, "drop_file", "left_anti"), later):
        write_drops(part, str(tmp_path / "drops"))
        stream = read_written_drops(spark, str(tmp_path / "drops"), 1).writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
        stream.foreachBatch(note).trigger(availableNow=True).start().awaitTermination()
    assert seen == [["z 1.ndjson"], ["c.ndjson"], ["m.ndjson"], ["b=%.ndjson"], ["a+b.ndjson"]]


def test_numbering_lines_moves_none(spark, tmp_path):
    (tmp_path / "a.ndjson").write_text("".join(f"line {k}\n" for k in range(1, 20_001)))
    (tmp_path / "b.ndjson").write_text("\nline 2\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_drop_files(spark, str(tmp_path))
        plan = lines._jdf.queryExecution().sparkPlan().toString()
        assert lines.rdd.getNumPartitions() > 5
        assert lines.where(F.col("text") != "").where(F.col("text") != F.concat(F.lit("line "), "line_no")).count() == 0
        assert lines.count() == 20_002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
