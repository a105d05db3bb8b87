"""Compare the store with all raw input, in both directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.config import work_root
from envpulse.functions.packages import is_not_stdlib
from envpulse.operators.packages import Allowlist, normalised_names

COUNTS = ["expected_sessions", "missing_sessions", "expected_packages", "missing_packages", "unexplained_sessions"]


def store_completeness(keyed: DataFrame, sessions: DataFrame, packages: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Per month and environment: what the raw events call for, what of it the store lacks, and what they don't explain.

    ``keyed`` are the valid events of all inputs (``event_hash, day, env_name,
    packages``); repeats count once.  A stored session that no event explains
    counts in the month of its own time.
    """
    first = lambda day: F.trunc(day, "month").alias("period_start")
    # The events are parsed once: a session without an allowed package has a row without name.
    name = F.col("package_name")
    names = normalised_names(keyed).select("event_hash", first("day"), "env_name", F.explode_outer(F.array_distinct("names")).alias("package_name"))
    allowed = allowlist.flag(names).withColumn("package_name", F.when(F.col("allowed") & is_not_stdlib(name), name)).drop("allowed")
    work_root(keyed.sparkSession)  # makes sure a checkpoint folder is set
    met = allowed.distinct().checkpoint()
    expected = met.drop("package_name").distinct()
    pairs = met.where(name.isNotNull())
    stored = sessions.select("event_hash", first("event_time"), "env_name")

    def marked(rows: DataFrame, others: DataFrame, keys: list[str], **counts: Column | str) -> DataFrame:
        found = rows.join(others.select(*keys).distinct().withColumn("found", F.lit(True)), keys, "left")
        lacking = F.count_if(F.col("found").isNull())
        values = {name: lacking if count == "lacking" else F.count(F.lit(1)) for name, count in counts.items()}
        columns = [values.get(name, F.lit(0)).cast("long").alias(name) for name in COUNTS]
        return found.groupBy("period_start", "env_name").agg(*columns)

    parts = (marked(expected, sessions, ["event_hash"], expected_sessions="all", missing_sessions="lacking")
             .union(marked(pairs, packages, ["event_hash", "package_name"], expected_packages="all", missing_packages="lacking"))
             .union(marked(stored, expected, ["event_hash"], unexplained_sessions="lacking")))
    return parts.groupBy("period_start", "env_name").agg(*[F.sum(name).alias(name) for name in COUNTS])
