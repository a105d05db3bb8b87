"""Merge sessions loaded from elsewhere into the form that an ingest gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.keys import session_key
from envpulse.operators.ordering import settle
from envpulse.sources.log_tree import path_order
from envpulse.sources.monthly import month_of
from envpulse.sources.store import PACKAGES_TABLE, SESSIONS_TABLE, Store


def consolidate_sessions(store: Store) -> DataFrame:
    """Make one session of all with the same UTC day, environment and user, under the key of these.

    Returns ``event_hash, event_time, env_name, user_id, source_file,
    merged_rows, packages`` for each.  The earliest ``inserted_at`` stays;
    process fields become null.  Packages move to the new keys, each pair once;
    those without a session go.  Packages are written first: if the run stops
    before the sessions are, they already lie under keys that the next run
    gives, which it recognises.
    """
    day = F.to_date("event_time")
    keyed = settle(store.sessions().withColumn("day", day).withColumn("key", session_key(F.col("day"), F.col("env_name"), F.col("user_id"))))
    per_file = keyed.groupBy("key", "day", "env_name", "user_id", "source_file").agg(F.count(F.lit(1)).alias("rows"), F.min("inserted_at").alias("first"))
    merged = (per_file.groupBy("key", "day", "env_name", "user_id")
              .agg(F.min_by("source_file", F.when(F.col("source_file").isNotNull(), path_order(F.col("source_file")))).alias("source_file"),
                   F.sum("rows").alias("merged_rows"), F.min("first").alias("inserted_at"))
              .withColumn("event_time", F.col("day").cast("timestamp")).checkpoint())
    old_keys = keyed.select("event_hash", "key")
    moved_before = merged.select("key").join(old_keys.select(F.col("event_hash").alias("key")), "key", "left_anti")
    new_keys = old_keys.union(moved_before.select("key", "key"))
    packages = (store.packages().join(new_keys, "event_hash").groupBy("key", "package_name").agg(F.min("inserted_at").alias("inserted_at"))
                .join(merged.select("key", month_of(F.col("day")).alias("month")), "key").withColumnRenamed("key", "event_hash").checkpoint())
    store.replace(PACKAGES_TABLE, packages)
    empty = [F.lit(None).alias(c) for c in ("pid", "sys_executable", "sys_prefix", "source_line")]
    store.replace(SESSIONS_TABLE, merged.withColumnRenamed("key", "event_hash").select("*", *empty, month_of(F.col("day")).alias("month")))
    counts = packages.groupBy(F.col("event_hash").alias("key")).agg(F.count("package_name").alias("packages"))
    return (merged.join(counts, "key", "left")
            .select(F.col("key").alias("event_hash"), "event_time", "env_name", "user_id", "source_file", "merged_rows",
                    F.coalesce("packages", F.lit(0)).cast("long").alias("packages")))
