"""Flat events -> UTC days, session keys and one session row per user-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.keys import session_key
from envpulse.functions.timestamps import timestamp_problem, with_utc_day
from envpulse.operators.ordering import settle
from envpulse.sources.log_tree import path_order


def with_day(events: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date of ``timestamp``; null when missing or invalid)."""
    return settle(with_utc_day(events, "timestamp", "day"))


def valid_events(events: DataFrame) -> DataFrame:
    """Events with an environment, a user and a valid timestamp, with their ``day``.

    Repeated events are kept: counters count attempts.
    """
    return (with_day(events)
            .where(F.col("env_name").isNotNull() & F.col("user_id").isNotNull()
                   & F.col("day").isNotNull()))


def rejected_events(events: DataFrame) -> DataFrame:
    """Events that cannot become sessions, with ``reason``.

    ``no_env_or_user`` first, then ``no_timestamp`` (null or blank) and
    ``bad_timestamp`` (present but not a valid ISO timestamp).
    """
    reason = (F.when(F.col("env_name").isNull() | F.col("user_id").isNull(), F.lit("no_env_or_user"))
              .otherwise(timestamp_problem(F.col("timestamp"), F.col("day"))))
    return with_day(events).withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("day")


def with_session_key(days: DataFrame) -> DataFrame:
    """Add ``event_hash``: the session key of (day, env_name, user_id)."""
    return days.withColumn("event_hash", session_key(F.col("day"), F.col("env_name"), F.col("user_id")))


def dedupe_sessions(keyed: DataFrame) -> DataFrame:
    """One row per session key: UTC midnight, env, user and the least source file.

    The least ``source_file`` compares paths part by part (the order files
    are read in), ignoring nulls.  Events first collapse to distinct
    (session, file) pairs in a hash aggregate, combined map-side, so a hot
    user-day shrinks before any shuffle; the part-by-part minimum then runs
    on those few rows per session.
    """
    keys = ["event_hash", "day", "env_name", "user_id"]
    per_file = keyed.select(*keys, "source_file").distinct()
    return (per_file.groupBy(*keys)
            .agg(F.min_by("source_file", path_order(F.col("source_file"))).alias("source_file"))
            .select("event_hash", F.col("day").cast("timestamp").alias("event_time"),
                    "env_name", "user_id", "source_file"))


# What the columns that name an event's origin stand for.
SOURCE_KINDS = {"source_file": "log_file", "drop_file": "drop"}


def trace_sources(keyed: DataFrame, columns: list[str]) -> DataFrame:
    """``(event_hash, source_kind, source)`` for each origin that an event names in ``columns``."""
    origins = F.array(*[F.struct(F.lit(SOURCE_KINDS[c]).alias("source_kind"), F.col(c).alias("source")) for c in columns])
    return keyed.select("event_hash", F.inline(origins)).where(F.col("source").isNotNull())
