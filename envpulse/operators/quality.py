"""Data-quality checks over drops and the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_AFTER_DAYS = 7


def drop_quality_report(drop_lines: DataFrame) -> DataFrame:
    """Per NDJSON drop: physical, blank and malformed lines, events, and how many events
    can become sessions, so that a producer's broken drops are easy to find.

    Lines are parsed once; ``n_lines = blank_lines + bad_lines + events`` and
    ``events = valid_events + rejected_events``.
    """
    from envpulse.operators.events import BAD, BLANK, EVENT, classify_lines, flat_fields
    from envpulse.operators.sessions import with_day

    classified = classify_lines(drop_lines, "text")
    flat = with_day(flat_fields(classified, ["drop_file", "arrived_at", "line_kind"]))
    is_event = F.col("line_kind") == EVENT
    valid = is_event & F.col("env_name").isNotNull() & F.col("user_id").isNotNull() & F.col("day").isNotNull()
    return (flat.groupBy("drop_file")
            .agg(F.max("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("line_kind") == BLANK).alias("blank_lines"),
                 F.count_if(F.col("line_kind") == BAD).alias("bad_lines"),
                 F.count_if(is_event).alias("events"),
                 F.count_if(valid).alias("valid_events"),
                 F.count_if(is_event & ~valid).alias("rejected_events")))


def late_events_by_drop(valid: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per drop: events, events dated more than N days before arrival, largest lag.

    ``valid`` holds valid flat events with ``drop_file``, ``arrived_at`` and
    ``day``.  Lags are whole days between the arrival date (UTC) and the
    event day; negative when events are dated after the arrival.
    """
    lag = F.datediff(F.to_date("arrived_at"), F.col("day"))
    return (valid.groupBy("drop_file")
            .agg(F.max("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(lag > late_after_days).alias("late_events"),
                 F.max(lag).cast("long").alias("max_lag_days")))


def arrival_lag_histogram(valid: DataFrame) -> DataFrame:
    """Valid drop events per whole-day lag between arrival date and event day.

    ``(lag_days, events, events_up_to)``: ``events_up_to`` counts events
    with at most that lag, i.e. what a watermark of ``lag_days`` would keep.
    The group key is small (one row per distinct lag), so the running total
    is a window over that small result.
    """
    lag = F.datediff(F.to_date("arrived_at"), F.col("day")).cast("long")
    counts = valid.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("events"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("events_up_to", F.sum("events").over(upto).cast("long")).orderBy("lag_days")


def store_constraint_violations(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Every violation of the store's keys and not-null rules, one row each.

    Columns: check, table_name, event_hash, package_name, n.
    """
    def rows(df, check, table, pkg=None, n=None):
        return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                         F.col("event_hash"),
                         (F.col("package_name") if pkg else F.lit(None).cast("string")).alias("package_name"),
                         (n if n is not None else F.lit(1).cast("long")).alias("n"))

    s_required = ["event_hash", "event_time", "env_name", "user_id", "inserted_at"]
    p_required = ["event_hash", "package_name", "inserted_at"]
    dup_sessions = (sessions.groupBy("event_hash").agg(F.count(F.lit(1)).alias("n"))
                    .where((F.col("n") > 1) & F.col("event_hash").isNotNull()))
    null_sessions = sessions.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in s_required]))
    null_packages = packages.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in p_required]))
    dup_packages = (packages.groupBy("event_hash", "package_name").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1))
    orphans = packages.join(sessions.select("event_hash").where(F.col("event_hash").isNotNull()),
                            "event_hash", "left_anti")
    return reduce(DataFrame.unionByName, [
        rows(dup_sessions, "duplicate_session", "env_sessions", n=F.col("n")),
        rows(null_sessions, "null_required", "env_sessions"),
        rows(null_packages, "null_required", "session_packages", pkg=True),
        rows(dup_packages, "duplicate_package", "session_packages", pkg=True, n=F.col("n")),
        rows(orphans, "orphan_package", "session_packages", pkg=True),
    ])
