"""Close old months: keep their figures, delete their sessions, and let no late event bring them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from envpulse.operators import usage
from envpulse.plans.ingest import delete_sessions_before
from envpulse.sources.monthly import MonthlyTable, month_of
from envpulse.sources.store import LOADED, PACKAGES_TABLE, SESSIONS_TABLE, Store

FIGURES = (StructType().add("period_start", DateType()).add("env_name", StringType()).add("sessions", LongType()).add("unique_users", LongType()))
PACKAGE_USES = (StructType().add("period_start", DateType()).add("env_name", StringType()).add("package_name", StringType()).add("package_uses", LongType()))


class ClosedMonths:
    """Figures of months whose sessions are gone, below ``path``."""

    def __init__(self, store: Store, path: str):
        self.store = store
        self.usage = MonthlyTable(store.spark, f"{path}/usage_monthly", FIGURES)
        self.package_uses = MonthlyTable(store.spark, f"{path}/package_uses", PACKAGE_USES)

    def close_before(self, first_open: dt.date) -> None:
        """Keep monthly usage and package uses of all months before ``first_open``, then delete their sessions.

        Figures are stored before anything is deleted, and a month that is closed
        already keeps them, so a stopped run can simply be started again.
        """
        if first_open.day != 1:
            raise ValueError("only whole months can be closed")
        last, store = f"{first_open:%Y-%m}", self.store
        months = [m for m in store.tables[SESSIONS_TABLE].versions() if m == LOADED or m < last]
        old = store.read(SESSIONS_TABLE, months).where(F.col("event_time") < F.lit(first_open).cast("timestamp"))
        start = usage.period_start("month").alias("period_start")
        uses = (usage.join_session_packages(old, store.read(PACKAGES_TABLE, months)).groupBy(start, "env_name", "package_name")
                .agg(F.count(F.lit(1)).alias("package_uses")))
        # The monthly figures come last: they mark a month as closed.
        closed = list(self.usage.versions())
        for table, rows in ((self.package_uses, uses), (self.usage, usage.usage(old, "month"))):
            new = rows.withColumn("month", month_of(F.col("period_start"))).where(~F.col("month").isin(closed)).checkpoint()
            table.replace(new, [r[0] for r in new.select("month").distinct().collect()])
        delete_sessions_before(store, f"{first_open} 00:00:00")

    def usage_monthly(self) -> DataFrame:
        """Monthly usage per environment, from kept figures where ``closed`` and from the store elsewhere."""
        now = usage.usage(self.store.sessions(), "month").withColumn("closed", F.lit(False))
        return self.usage.read().withColumn("closed", F.lit(True)).unionByName(now)
