"""Upload and ingest: flat events -> new sessions, new package pairs, audit row.

The merge is idempotent.  Session rows are insert-if-absent (the first
stored row for a key wins), package pairs accumulate: a later event of a
stored session can add packages to it.  Sessions are appended before
packages, and each is anti-joined against *its own* table, so a retry after
a crash between the two appends repairs the store.  Counters count
attempts, not new rows, so a repeated run reports the same numbers and adds
only an audit row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.config import work_root
from envpulse.functions.packages import stdlib_module_names
from envpulse.operators.events import flatten_log_events
from envpulse.operators.ordering import settle
from envpulse.operators.packages import Allowlist, packages_by_session
from envpulse.operators.sessions import dedupe_sessions, with_day, with_session_key
from envpulse.schemas import SUMMARY_COLUMNS
from envpulse.sources.log_tree import LogTree
from envpulse.sources.monthly import month_of
from envpulse.sources.store import LOADED, PACKAGES_TABLE, SESSIONS_TABLE, Store

MODE = "users_only"


@dataclass
class UploadResult:
    """What one upload did: its counters and the rows it appended."""

    rows_in_file: int
    rows_parsed: int
    bad_rows: int
    packages_inserted: int
    packages_skipped_untracked: int
    packages_deleted_existing: int
    tracked_packages_count: int
    sessions_added: DataFrame
    packages_added: DataFrame
    run: DataFrame
    #: Months of the store in which a session of the upload may lie.
    months: list[str]

    def summary(self, spark) -> DataFrame:
        """The run summary as one row (mode is always ``users_only``)."""
        values = [self.rows_in_file, self.rows_parsed, self.bad_rows, self.packages_inserted,
                  self.packages_skipped_untracked, self.packages_deleted_existing,
                  self.tracked_packages_count, MODE]
        schema = ", ".join(f"{c} long" for c in SUMMARY_COLUMNS[:-1]) + ", mode string"
        return spark.createDataFrame([tuple(values)], schema)


# A batch with at most this many distinct keys is broadcast to filter the
# stored table first, so the (much larger) store is scanned but not shuffled.
BATCH_KEYS_BROADCAST_LIMIT = 500_000


def stored_rows(stored: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """``stored`` rows that a batch of sessions with these ``keys`` may meet.

    When there are at most BATCH_KEYS_BROADCAST_LIMIT keys, the stored rows
    sharing them are found with a broadcast semi-join, a map-side filter over
    the store, and only that small set takes part in later joins.
    """
    return stored.join(F.broadcast(keys), "event_hash", "left_semi") if n_keys <= BATCH_KEYS_BROADCAST_LIMIT else stored


def new_names(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch sessions with those of their package ``names`` that are not stored yet."""
    held = stored.groupBy("event_hash").agg(F.collect_set("package_name").alias("_held"))
    new = F.when(F.col("_held").isNull(), F.col("names")).otherwise(F.array_except("names", "_held"))
    return batch.join(held, "event_hash", "left").withColumn("names", new).drop("_held")


def beside_their_sessions(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """``batch`` in the month where its sessions lie: ``loaded`` if they came from elsewhere.

    A session that was loaded several times gets its new ``names`` as often.
    """
    there = loaded.groupBy("event_hash").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    found = F.col("_times").isNotNull()
    names = F.when(F.col("_times") > 1, F.flatten(F.array_repeat("names", F.col("_times")))).otherwise(F.col("names"))
    return (batch.join(there, "event_hash", "left").withColumn("names", names)
            .withColumn("month", F.when(found, LOADED).otherwise(F.col("month"))).drop("_times"))


def session_rows(sessions: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Stored shape of new sessions: process fields and source_line null."""
    return sessions.select(
        "event_hash", "event_time", "env_name", "user_id",
        F.lit(None).cast("long").alias("pid"), F.lit(None).cast("string").alias("sys_executable"),
        F.lit(None).cast("string").alias("sys_prefix"), "source_file",
        F.lit(None).cast("int").alias("source_line"), F.lit(run_at).alias("inserted_at"))


def upload_events(store: Store, events: DataFrame, id_cols: list[str], allowlist: Allowlist,
                  input_file: str, run_at: dt.datetime | None = None,
                  packages_deleted_existing: int = 0, reliable: bool = False,
                  audited: bool = False, not_before: dt.date | None = None) -> UploadResult:
    """Merge flat events into the store and append one audit row, unless ``audited`` before.

    ``events`` are flat events (one per parsed line, repeats kept) with the
    identifying columns ``id_cols``.  They are parsed once, so tables and
    counters see the same rows: kept in executor memory and local disk, or,
    with ``reliable``, written to the session's shared checkpoint folder so
    that a lost executor never forces a re-parse (worth it for very large
    batches).  Events of days before ``not_before`` are read but add nothing.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    # Other fields aren't stored, so they are neither read out of the lines nor kept.
    days = with_day(events.select("env_name", "user_id", "timestamp", "packages", "source_file")).drop("timestamp")
    valid = F.col("env_name").isNotNull() & F.col("user_id").isNotNull() & F.col("day").isNotNull()
    parsed = settle(with_session_key(days.withColumn("_valid", valid)))
    if reliable:
        work_root(store.spark)  # makes sure a checkpoint folder is set
        parsed = parsed.checkpoint(eager=True)
    else:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.agg(F.count(F.lit(1)), F.count_if("_valid"), F.collect_set(F.when(F.col("_valid"), month_of(F.col("day"))))).first()
        rows_in_file, rows_parsed = int(counts[0]), int(counts[1])
        # A key names its day, so only these months can hold it, or a session loaded from elsewhere.
        months = [*counts[2], LOADED]
        keyed = parsed.where("_valid").drop("_valid")
        if not_before:
            keyed = keyed.where(F.col("day") >= F.lit(not_before))
        keys = keyed.select("event_hash").distinct()

        def known(table: str, months: list[str], *columns: str) -> DataFrame:
            # Valid events bound the number of distinct sessions from above.
            return stored_rows(store.read(table, months).select(*columns), keys, rows_parsed)

        new_sessions = dedupe_sessions(keyed).join(known(SESSIONS_TABLE, months, "event_hash"), "event_hash", "left_anti")
        added_sessions = store.append(SESSIONS_TABLE, session_rows(new_sessions, run_at).withColumn("month", month_of(F.col("event_time"))))
        batch = packages_by_session(keyed, allowlist).withColumn("month", month_of(F.col("day")))
        batch = new_names(batch, known(PACKAGES_TABLE, months, "event_hash", "package_name"))
        # Kept by session, which takes less room than a row for each name.
        batch = beside_their_sessions(batch, known(SESSIONS_TABLE, [LOADED], "event_hash")).checkpoint()
        counts = batch.agg(F.sum("inserted"), F.sum("skipped")).first()
        packages_inserted, skipped = int(counts[0] or 0), int(counts[1] or 0)
        added_packages = store.append(
            PACKAGES_TABLE, batch.select("event_hash", F.explode("names").alias("package_name"), F.lit(run_at).alias("inserted_at"), "month"), kept=True)
        run = (store.runs().where(F.col("input_file") == input_file) if audited else
               store.record_run(input_file, rows_in_file, rows_parsed, rows_in_file - rows_parsed, run_at))
    finally:
        parsed.unpersist()
    return UploadResult(rows_in_file, rows_parsed, rows_in_file - rows_parsed, packages_inserted,
                        skipped, packages_deleted_existing, allowlist.size,
                        added_sessions, added_packages, run, months)


def cleanup_packages(store: Store, allowlist: Allowlist) -> DataFrame:
    """Delete stored package rows that are '_'-prefixed, standard-library or unlisted.

    The kept rows become new versions of their months; the old files stay.
    Sessions are untouched.  Returns the deleted rows, read from those files.
    """
    current = store.read(PACKAGES_TABLE, with_month=True)
    name = F.col("package_name")
    internal = (F.substring(name, 1, 1) == "_") | name.isin(sorted(stdlib_module_names()))
    # An inactive (empty) allowlist flags every name as listed.
    flagged = (allowlist.flag(current, "_listed")
               .withColumn("_drop", F.coalesce(internal | ~F.col("_listed"), F.lit(False))))
    store.replace(PACKAGES_TABLE, flagged.where(~F.col("_drop")).drop("_listed", "_drop"))
    # ``current`` keeps reading the old files, so this gives the same rows again.
    return flagged.where(F.col("_drop")).select("event_hash", "package_name")


def run_cleanup(store: Store, allowlist: Allowlist, run_at: dt.datetime | None = None) -> DataFrame:
    """The maintenance run: cleanup, then an all-zero audit row for ``/dev/null``."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    deleted = cleanup_packages(store, allowlist)
    store.record_run("/dev/null", 0, 0, 0, run_at)
    return deleted


def delete_sessions_before(store: Store, cutoff: str) -> DataFrame:
    """Retention delete: sessions before ``cutoff`` and all their package rows.

    Only months that can hold such sessions are read and written anew.  Returns
    the removed package rows.  Packages go first: a run stopped in between
    leaves the old sessions to be found by the next one, and no packages without
    a session.
    """
    before = F.lit(cutoff).cast("timestamp")
    last = store.spark.range(1).select(month_of(before)).first()[0]
    months = [m for m in store.tables[SESSIONS_TABLE].versions() if m == LOADED or m <= last]
    sessions, packages = (store.read(table, months, with_month=True) for table in (SESSIONS_TABLE, PACKAGES_TABLE))
    old = F.col("event_time") < before
    deleted_keys = sessions.where(old).select("event_hash")
    store.replace(PACKAGES_TABLE, packages.join(deleted_keys, "event_hash", "left_anti"), months)
    store.replace(SESSIONS_TABLE, sessions.where(~old | F.col("event_time").isNull()), months)
    return packages.join(deleted_keys, "event_hash", "left_semi").select("event_hash", "package_name")


def ingest_log_tree(store: Store, tree: LogTree, allowlist: Allowlist, max_files: int = 0,
                    cleanup: bool = False, run_at: dt.datetime | None = None) -> UploadResult:
    """The entry job: optional cleanup, scan, reduce, merge and audit.

    ``max_files > 0`` ingests only the first files in part-by-part path
    order, as a trial run does.
    """
    deleted = 0
    if cleanup:
        deleted_rows = cleanup_packages(store, allowlist)
        deleted = deleted_rows.count()
    events = flatten_log_events(tree.first_files(max_files).scan())
    return upload_events(store, events, ["source_file", "source_line"], allowlist,
                         tree.root, run_at, packages_deleted_existing=deleted)
