"""Stored copies of the two daily usage views, kept current after uploads.

An upload changes the figures of few days: those of its new sessions, and those
of stored sessions that gained a package.  Only the months of these days are
counted again and written anew; all other files of the copies stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from envpulse.operators import usage
from envpulse.plans.ingest import UploadResult
from envpulse.sources.monthly import MonthlyTable, month_of
from envpulse.sources.store import LOADED, PACKAGES_TABLE, SESSIONS_TABLE, Store

DAILY = StructType().add("day", TimestampType()).add("env_name", StringType()).add("sessions", LongType()).add("active_users", LongType())
PACKAGE_DAILY = (StructType().add("day", TimestampType()).add("env_name", StringType()).add("package_name", StringType())
                 .add("package_uses", LongType()).add("users_using_package", LongType()))


class UsageTables:
    """Copies of ``daily_usage`` and ``package_daily_usage`` of ``store`` below ``path``."""

    def __init__(self, store: Store, path: str):
        self.store = store
        self.daily_usage = MonthlyTable(store.spark, f"{path}/daily_usage", DAILY, "day")
        self.package_daily_usage = MonthlyTable(store.spark, f"{path}/package_daily_usage", PACKAGE_DAILY, "day")

    def rebuild(self) -> None:
        """Count everything anew."""
        self._write(self.store.sessions(), self.store.packages(), None)

    def _write(self, sessions: DataFrame, packages: DataFrame, months: list[str] | None) -> None:
        month = month_of(F.col("day"))
        self.daily_usage.replace(usage.daily_usage(sessions).withColumn("month", month), months)
        self.package_daily_usage.replace(usage.package_daily_usage(sessions, packages).withColumn("month", month), months)

    def changed_months(self, upload: UploadResult) -> list[str]:
        """Months of the stored sessions that an upload added or gave packages."""
        keys = upload.sessions_added.select("event_hash").union(upload.packages_added.select("event_hash")).distinct()
        changed = self.store.read(SESSIONS_TABLE, upload.months).join(keys, "event_hash", "left_semi")
        return sorted(r[0] for r in changed.select(month_of(F.col("event_time"))).distinct().collect())

    def refresh(self, upload: UploadResult) -> list[str]:
        """Bring both copies up to date after ``upload``; returns the months written anew.

        A refresh that was stopped is made good by another one with the same
        upload, or by :meth:`rebuild`.
        """
        months = self.changed_months(upload)
        if months:
            # Sessions loaded from elsewhere lie apart, whatever their month.
            sessions = self.store.read(SESSIONS_TABLE, [*months, LOADED]).where(month_of(F.col("event_time")).isin(months))
            self._write(sessions, self.store.read(PACKAGES_TABLE, [*months, LOADED]), months)
        return months
