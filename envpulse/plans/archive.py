"""An archive of flat events by month, each event once.

Drops repeat events; the archive holds each distinct one, so that the drops can
be deleted and the store rebuilt.  Events are equal when all their fields are, so
equal ones share a month and a month can be read and added to alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import work_root
from envpulse.operators.ordering import settle
from envpulse.operators.sessions import with_day, with_session_key
from envpulse.schemas import FLAT_EVENT
from envpulse.sources.monthly import MonthlyTable, month_of

#: Where events lie that can't become sessions.
UNDATED = "undated"
FIELDS = FLAT_EVENT.fieldNames()


def event_archive(spark: SparkSession, path: str) -> MonthlyTable:
    """The archive at ``path``; ``read(["2024-05"])`` gives one month."""
    return MonthlyTable(spark, path, FLAT_EVENT)


def archive_events(events: DataFrame, archive: MonthlyTable) -> DataFrame:
    """Add ``events`` that the archive lacks; returns what was met in each month.

    ``(period_start, events, repeats, sessions)``: distinct events, further
    copies of them, and distinct sessions.  Events without a valid day,
    environment or user are archived apart and not counted.  Running it again
    adds nothing.
    """
    work_root(events.sparkSession)
    # Copies are combined before the shuffle, however many an event has.
    distinct = events.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    valid = F.col("env_name").isNotNull() & F.col("user_id").isNotNull() & F.col("day").isNotNull()
    month = F.when(valid, month_of(F.col("day"))).otherwise(UNDATED)
    dated = settle(with_session_key(with_day(distinct)).withColumn("month", month)).checkpoint()
    met = [r[0] for r in dated.select("month").distinct().collect()]
    new, known = dated.select(*FIELDS, "month"), [month for month in archive.versions() if month in met]
    if known:  # only their events can be stored already
        stored = archive.read(known, with_month=True).select(*FIELDS, "month")
        again = F.col("month").isin(known)
        new = new.where(~again).union(new.where(again).subtract(stored)).checkpoint()
    archive.append(new)
    return (dated.where(F.col("month") != UNDATED).groupBy(F.trunc("day", "month").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("events"), (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
                 F.count_distinct("event_hash").alias("sessions")))
