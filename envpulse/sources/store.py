"""The analytics store: sessions, their packages and the audit of ingest runs.

All three are plain Parquet tables by month (:mod:`envpulse.sources.monthly`).  A
session that an ingest made lies in the month of its day, which is part of its
key, and so do its packages.  So an upload looks for stored keys only in
the months of its own events.  Sessions loaded from elsewhere may have any key; they
lie apart under ``loaded``, which every upload searches too and none makes
larger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import configure, work_root
from envpulse.functions.keys import session_key
from envpulse.schemas import INGEST_RUNS, SESSION_PACKAGES, SESSIONS
from envpulse.sources.monthly import MonthlyTable, month_of
from envpulse.sources.tables import table_path

SESSIONS_TABLE, PACKAGES_TABLE, RUNS_TABLE = "sessions", "session_packages", "ingest_runs"
TABLE_SCHEMAS = {SESSIONS_TABLE: SESSIONS, PACKAGES_TABLE: SESSION_PACKAGES, RUNS_TABLE: INGEST_RUNS}
# Rows are sorted by this column inside each file, so that Parquet min/max
# statistics let time-range reports skip row groups.
CLUSTER_BY = {SESSIONS_TABLE: "event_time", PACKAGES_TABLE: "event_hash"}
#: Where sessions lie whose key isn't that of their day, environment and user.
LOADED = "loaded"


class Store:
    """Session, package and audit tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.tables = {name: MonthlyTable(spark, f"{self.root}/{name}", schema, CLUSTER_BY.get(name))
                       for name, schema in TABLE_SCHEMAS.items()}

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: dict[str, str] | None = None) -> "Store":
        """A store at ``root``; tables that are still empty are filled from the ``base`` Parquet paths, sessions first."""
        store = cls(spark, root)
        for table in TABLE_SCHEMAS:
            if base and table in base and not store.tables[table].versions():
                rows = spark.read.schema(TABLE_SCHEMAS[table]).parquet(base[table])
                store.tables[table].append(store._with_month(table, rows))
        return store

    def _with_month(self, table: str, rows: DataFrame) -> DataFrame:
        if "month" in rows.columns:
            return rows
        if table == RUNS_TABLE:
            return rows.withColumn("month", month_of(F.col("run_at")))
        if table == SESSIONS_TABLE:
            own = session_key(F.to_date("event_time"), F.col("env_name"), F.col("user_id"))
            return rows.withColumn("month", F.when(F.col("event_hash") == own, month_of(F.col("event_time"))).otherwise(LOADED))
        sessions = self.read(SESSIONS_TABLE, with_month=True).select("event_hash", "month")
        return rows.join(sessions, "event_hash", "left").withColumn("month", F.coalesce("month", F.lit(LOADED)))

    def read(self, table: str, months: list[str] | None = None, with_month: bool = False) -> DataFrame:
        """A table as it is now, whole or only the given months; later writes don't change what is read."""
        return self.tables[table].read(months, with_month)

    def sessions(self) -> DataFrame:
        return self.read(SESSIONS_TABLE)

    def packages(self) -> DataFrame:
        return self.read(PACKAGES_TABLE)

    def runs(self) -> DataFrame:
        return self.read(RUNS_TABLE)

    def append(self, table: str, rows: DataFrame, kept: bool = False) -> DataFrame:
        """Append ``rows``; returns them as stored.

        They are worked out once and kept in the shared checkpoint folder, as
        they may depend on what the table held before, unless they come from
        rows that are ``kept`` there already.
        """
        work_root(self.spark)
        new = self._with_month(table, rows).select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table]], "month")
        new = new if kept else new.checkpoint()
        self.tables[table].append(new)
        return new.drop("month")

    def replace(self, table: str, rows: DataFrame, months: list[str] | None = None) -> None:
        """Make ``rows``, which may come from the table itself, its only ones, or those of ``months``."""
        self.tables[table].replace(self._with_month(table, rows), months)

    def compact(self, table: str, max_files: int = 8) -> list[str]:
        """Merge the files of those months that micro-batches have filled with many small ones."""
        return self.tables[table].compact(max_files)

    def record_run(self, input_file: str, rows_in_file: int, rows_parsed: int, bad_rows: int,
                   run_at: dt.datetime) -> DataFrame:
        """Append one audit row, id = largest id + 1; returns it."""
        last = self.runs().agg(F.max("id")).first()[0]
        row = [(int(last or 0) + 1, run_at, input_file, int(rows_in_file), int(rows_parsed), int(bad_rows))]
        return self.append(RUNS_TABLE, self.spark.createDataFrame(row, INGEST_RUNS))


def store_over_tables(spark: SparkSession, root: str, folder: str) -> Store:
    """A new store at ``root`` starting from a folder's env_sessions/session_packages/ingest_runs."""
    return Store.create(spark, root, {
        SESSIONS_TABLE: table_path(folder, "env_sessions"),
        PACKAGES_TABLE: table_path(folder, "session_packages"),
        RUNS_TABLE: table_path(folder, "ingest_runs"),
    })
