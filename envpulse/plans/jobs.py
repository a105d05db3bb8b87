"""Named jobs over a folder of input tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)``, reads the tables it needs with fixed
schemas and returns a DataFrame.  Jobs that write (uploads, ingests,
cleanups) work on a fresh store in the cluster's shared work folder whose
first version is the folder's ``env_sessions``, ``session_packages`` and
``ingest_runs``; the input folder itself is never written.

Dashboard parameters default to the standard report window (noon of
2024-10-01 to midnight of 2025-03-31, UTC), the allowlist to the spec file
``tracked.txt`` and the watch list to the four watched packages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import configure, new_work_dir
from envpulse.operators import usage as u
from envpulse.operators.events import bad_lines, flatten_log_events
from envpulse.operators.events import read_flat_events as parse_drop_lines
from envpulse.operators.ordering import spread
from envpulse.operators.packages import (Allowlist, dedupe_packages as dedupe_pairs,
                                         explode_packages as explode_names, load_allowlist as allowlist_names,
                                         missing_spec_files, parse_package_specs as spec_names, tracked_specs,
                                         untracked_package_counts as untracked_counts)
from envpulse.operators.quality import arrival_lag_histogram as lag_histogram
from envpulse.operators.quality import drop_quality_report as drop_quality
from envpulse.operators.quality import late_events_by_drop as lateness, store_constraint_violations as violations
from envpulse.operators.sessions import (dedupe_sessions as dedupe_keyed, rejected_events, trace_sources,
                                         valid_events, with_session_key)
from envpulse.plans import reports
from envpulse.plans.archive import archive_events as archive, event_archive
from envpulse.plans.closing import ClosedMonths
from envpulse.plans.completeness import store_completeness as completeness
from envpulse.plans.consolidate import consolidate_sessions as consolidate
from envpulse.plans.dump import (dump_log_tree as dump_tree, file_quality_report as quality_report,
                                 read_written_events, scan_stats as tree_stats)
from envpulse.plans.ingest import (delete_sessions_before,
                                   ingest_log_tree as ingest_tree, run_cleanup, upload_events)
from envpulse.plans.usage_tables import UsageTables
from envpulse.plans.views import register_views as register_all, view_row_counts
from envpulse.sources.log_tree import LogTree, MissingLogRoot, log_tree_from_tables, read_log_tree
from envpulse.sources.store import Store, store_over_tables
from envpulse.sources.tables import read_table

TRACKED_SPECS = ["tracked.txt"]
WINDOW_START, WINDOW_END = "2024-10-01 12:00:00", "2025-03-31 00:00:00"
DAY_WINDOW_START = "2024-10-01 00:00:00"
CHOSEN_ENV = "wx-25.01"
FIRST_FILES = 40
MODIFIED_AFTER = "2025-03-01 00:00:00"
RETENTION_CUTOFF = "2024-03-01 00:00:00"
FIRST_OPEN_MONTH = dt.date(2025, 1, 1)
DROP_ID = ["drop_file", "line_no"]
DROPS_INPUT = "dump_lines"


# -- shared inputs --------------------------------------------------------
def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure(spark), folder, name)


def log_tree(spark: SparkSession, folder: str) -> LogTree:
    """The log tree given by the folder's log_files and log_lines (root /logs)."""
    return log_tree_from_tables(_t(spark, folder, "log_files"), spread(_t(spark, folder, "log_lines")))


def flat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flat events parsed from the NDJSON drops (``dump_lines``)."""
    return parse_drop_lines(spread(_t(spark, folder, "dump_lines")))


def keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    return with_session_key(valid_events(flat_events(spark, folder)))


def allowlist(spark: SparkSession, folder: str, spec_files=None) -> Allowlist:
    """The allowlist of the chosen spec files; a file absent from the table is an error."""
    spec_files = TRACKED_SPECS if spec_files is None else spec_files
    specs = _t(spark, folder, "package_specs")
    missing = missing_spec_files(specs, spec_files)
    if missing:
        raise FileNotFoundError(f"spec files not found: {missing}")
    return Allowlist(allowlist_names(specs, spec_files))


def fresh_store(spark: SparkSession, folder: str) -> Store:
    """A new store in the shared work folder, starting from the folder's tables."""
    return store_over_tables(spark, new_work_dir(spark, "store"), folder)


def _sessions(spark, folder):
    return _t(spark, folder, "env_sessions")


def _packages(spark, folder):
    return _t(spark, folder, "session_packages")


SESSION_COLUMNS = ["event_hash", "event_time", "env_name", "user_id", "source_file"]


# -- parsing the drops ----------------------------------------------------
def read_flat_events(spark, folder):
    """Flat events of the NDJSON drops, blank and malformed lines dropped."""
    return flat_events(spark, folder).drop("arrived_at")


def event_days(spark, folder):
    """Valid flat events with their UTC day."""
    return valid_events(flat_events(spark, folder)).select("drop_file", "line_no", "env_name", "user_id", "day")


def bad_timestamp_rows(spark, folder):
    """Flat events that cannot become sessions, with the reason."""
    return (rejected_events(flat_events(spark, folder))
            .select("drop_file", "line_no", "reason", F.col("timestamp").alias("raw_timestamp")))


def session_keys(spark, folder):
    """The session key of every valid flat event."""
    return keyed_events(spark, folder).select("drop_file", "line_no", "event_hash")


def explode_packages(spark, folder):
    """Distinct normalised top-level package names per valid event."""
    return explode_names(keyed_events(spark, folder), DROP_ID)


def untracked_package_counts(spark, folder):
    """Occurrences and events of every package the allowlist rejects."""
    return untracked_counts(keyed_events(spark, folder), DROP_ID, allowlist(spark, folder))


def dedupe_sessions(spark, folder):
    """One session row per UTC day, environment and user of the drops."""
    return dedupe_keyed(keyed_events(spark, folder))


def dedupe_packages(spark, folder):
    """Distinct allowed (session, package) pairs of the drops."""
    exploded = explode_names(keyed_events(spark, folder), DROP_ID)
    return dedupe_pairs(exploded, allowlist(spark, folder)).select("event_hash", "package_name")


def late_events_by_drop(spark, folder):
    """Per drop: how late its events arrive."""
    return lateness(valid_events(flat_events(spark, folder)))


def drop_arrival_lag_histogram(spark, folder):
    """Valid drop events per day of lag between event and arrival."""
    return lag_histogram(valid_events(flat_events(spark, folder)))


def drop_quality_report(spark, folder):
    """Per drop: line kinds and how many events can become sessions."""
    return drop_quality(spread(_t(spark, folder, "dump_lines")))


# -- uploads into a store -------------------------------------------------
def _upload(spark, folder, store=None):
    store = store or fresh_store(spark, folder)
    return upload_events(store, flat_events(spark, folder), DROP_ID, allowlist(spark, folder), DROPS_INPUT)


def upload_flat_events(spark, folder):
    """Upload the drops into a store; the run summary."""
    return _upload(spark, folder).summary(spark)


def append_sessions(spark, folder):
    """The session rows an upload of the drops appends."""
    return _upload(spark, folder).sessions_added.select(*SESSION_COLUMNS)


def append_packages(spark, folder):
    """The package pairs an upload of the drops appends."""
    return _upload(spark, folder).packages_added.select("event_hash", "package_name")


def record_run(spark, folder):
    """The audit row an upload of the drops appends."""
    return _upload(spark, folder).run.select("id", "input_file", "rows_in_file", "rows_parsed", "bad_rows")


def cleanup_packages(spark, folder):
    """Maintenance cleanup of the stored packages; the deleted rows."""
    store = fresh_store(spark, folder)
    return run_cleanup(store, allowlist(spark, folder))


def delete_sessions_cascade(spark, folder):
    """Retention delete before the cut-off; the package rows removed with the sessions."""
    store = fresh_store(spark, folder)
    removed = delete_sessions_before(store, RETENTION_CUTOFF)
    return removed


def refresh_usage_tables(spark, folder):
    """Upload the drops and refresh the stored usage copies; the copy of package_daily_usage."""
    store = fresh_store(spark, folder)
    copies = UsageTables(store, new_work_dir(spark, "usage"))
    copies.rebuild()
    copies.refresh(_upload(spark, folder, store))
    return copies.package_daily_usage.read()


def archive_events(spark, folder):
    """Archive the events of the drops by month, each once; events, repeats and sessions of each month."""
    return archive(flat_events(spark, folder), event_archive(spark, new_work_dir(spark, "archive")))


def consolidate_sessions(spark, folder):
    """Merge loaded sessions into one per UTC day, environment and user; the merged sessions."""
    return consolidate(fresh_store(spark, folder))


def close_old_months(spark, folder):
    """Close the months before 2025, then upload the drops; monthly usage from kept figures and from the store."""
    store = fresh_store(spark, folder)
    closed = ClosedMonths(store, new_work_dir(spark, "closed"))
    closed.close_before(FIRST_OPEN_MONTH)
    upload_events(store, flat_events(spark, folder), DROP_ID, allowlist(spark, folder), DROPS_INPUT, not_before=FIRST_OPEN_MONTH)
    return closed.usage_monthly()


def store_completeness(spark, folder):
    """Per month and environment: sessions and packages that the store lacks, and sessions no raw event explains."""
    columns = ["event_hash", "day", "env_name", "packages"]
    keyed = keyed_events(spark, folder).select(*columns).union(_tree_keyed(spark, folder).select(*columns))
    return completeness(keyed, _sessions(spark, folder), _packages(spark, folder), allowlist(spark, folder))


# -- the log tree ---------------------------------------------------------
def scan_log_tree(spark, folder):
    """Every physical line of every scanned log file, with lineage."""
    return log_tree(spark, folder).scan()


def scan_first_files(spark, folder):
    """The first scanned files in path order, with their line counts."""
    tree = log_tree(spark, folder)
    ranked = tree.ranked_files().where(F.col("file_rank") <= FIRST_FILES).select("path", "file_rank")
    # Lines are counted for the kept files only.
    return (tree.first_files(FIRST_FILES).line_counts().join(ranked, "path")
            .select("source_file", F.col("file_rank").cast("long"), "n_lines"))


def scan_missing_root(spark, folder):
    """What a scan of an absent root gives: an error, or no lines where that is allowed.

    One row for the table's tree and one for each way to read a root that isn't there.
    """
    absent = new_work_dir(spark, "absent-root")
    try:
        read_log_tree(spark, absent)
        refused = False
    except MissingLogRoot:
        refused = True
    count = lambda tree, name, error: tree.scan().agg(F.lit(name).alias("root"), F.lit(error).alias("refused"), F.count("*").alias("n_lines"))
    empty = read_log_tree(spark, absent, allow_missing=True)
    return count(log_tree(spark, folder), "present", False).union(count(empty, "absent", refused)).union(count(empty, "absent, allowed", False))


def quarantine_bad_lines(spark, folder):
    """Scanned lines that are neither blank nor one JSON object."""
    return bad_lines(log_tree(spark, folder).scan())


def file_quality_report(spark, folder):
    """Per scanned file: physical, blank, malformed and parsed line counts."""
    return quality_report(log_tree(spark, folder))


def dump_log_tree(spark, folder):
    """The tree flattened to NDJSON in the work folder, read back."""
    path = new_work_dir(spark, "dump")
    dump_tree(log_tree(spark, folder), path)
    return read_written_events(spark, path)


def scan_stats(spark, folder):
    """Scan counters of one dump of the tree."""
    return tree_stats(log_tree(spark, folder))


def _tree_keyed(spark, folder):
    return with_session_key(valid_events(flatten_log_events(log_tree(spark, folder).scan())))


def log_tree_daily_active_users(spark, folder):
    """From the raw tree straight to daily active users per environment."""
    sessions = dedupe_keyed(_tree_keyed(spark, folder))
    return (sessions.groupBy(F.col("event_time").alias("time"), "env_name")
            .agg(F.count_distinct("user_id").alias("active_users"))
            .orderBy("time", "env_name"))


def log_tree_package_ranking(spark, folder):
    """From the raw tree straight to the per-environment package ranking."""
    # A session key belongs to one environment, which therefore travels with the pair.
    names = explode_names(_tree_keyed(spark, folder), ["env_name"])
    pairs = allowlist(spark, folder).keep(names).select("env_name", "event_hash", "package_name").distinct()
    return u.rank_packages(pairs.groupBy("env_name", "package_name").agg(F.count(F.lit(1)).alias("package_uses")))


def session_sources(spark, folder):
    """Every log file and drop with an event of a stored session."""
    dropped = trace_sources(keyed_events(spark, folder), ["source_file", "drop_file"])
    logged = trace_sources(_tree_keyed(spark, folder), ["source_file"])
    return logged.union(dropped).distinct().join(_sessions(spark, folder), "event_hash", "left_semi")


def ingest_log_tree(spark, folder):
    """The entry job over the log tree; the run summary."""
    return ingest_tree(fresh_store(spark, folder), log_tree(spark, folder), allowlist(spark, folder)).summary(spark)


def ingest_missing_root(spark, folder):
    """The entry job on an absent log root, not allowed and allowed; what each run did to the store."""
    store, allowed, absent, rows = fresh_store(spark, folder), allowlist(spark, folder), new_work_dir(spark, "absent-root"), []
    for allow_missing in (False, True):
        run = None
        try:
            run = ingest_tree(store, read_log_tree(spark, absent, allow_missing), allowed).run.first()
        except MissingLogRoot as error:
            if absent not in str(error):
                raise
        rows.append((allow_missing, run is None, run and run["id"], run and run["rows_in_file"], store.sessions().count(), store.packages().count()))
    return spark.createDataFrame(rows, "allow_missing boolean, failed boolean, run_id long, rows_in_file long, stored_sessions long, stored_packages long")


def ingest_with_cleanup(spark, folder):
    """The entry job with cleanup first; the run summary."""
    return ingest_tree(fresh_store(spark, folder), log_tree(spark, folder), allowlist(spark, folder),
                       cleanup=True).summary(spark)


def ingest_first_files(spark, folder):
    """A capped entry run over the first files; the run summary."""
    return ingest_tree(fresh_store(spark, folder), log_tree(spark, folder), allowlist(spark, folder),
                       max_files=FIRST_FILES).summary(spark)


def incremental_ingest_since(spark, folder):
    """Ingest only files modified after the instant; the sessions it adds."""
    tree = log_tree(spark, folder).modified_after(MODIFIED_AFTER)
    result = ingest_tree(fresh_store(spark, folder), tree, allowlist(spark, folder))
    return result.sessions_added.select(*SESSION_COLUMNS)


def ingest_rerun(spark, folder):
    """Ingest the tree twice into one store; what each run appended."""
    store = fresh_store(spark, folder)
    tree, allowed = log_tree(spark, folder), allowlist(spark, folder)
    rows = []
    for run_no in (1, 2):
        r = ingest_tree(store, tree, allowed, run_at=dt.datetime.now(dt.timezone.utc))
        rows.append((run_no, r.rows_in_file, r.rows_parsed, r.bad_rows,
                     r.sessions_added.count(), r.packages_added.count()))
    return spark.createDataFrame(rows, "run_no int, rows_in_file long, rows_parsed long, bad_rows long, "
                                       "sessions_added long, packages_added long")


# -- spec files -----------------------------------------------------------
def parse_package_specs(spark, folder):
    """Package names of every spec line that names one."""
    return spec_names(_t(spark, folder, "package_specs"))


def load_allowlist(spark, folder):
    """The allowlist of ``tracked.txt``."""
    return allowlist(spark, folder).names


# -- store views and reports ---------------------------------------------
def daily_usage(spark, folder):
    """Daily sessions (distinct fingerprints) and active users per environment."""
    return u.daily_usage(_sessions(spark, folder))


def package_daily_usage(spark, folder):
    """Daily session-package pairs and distinct users per environment and package."""
    return u.package_daily_usage(_sessions(spark, folder), _packages(spark, folder))


def usage_daily(spark, folder):
    """Per-day sessions and unique users per environment."""
    return u.usage(_sessions(spark, folder), "day")


def usage_weekly(spark, folder):
    """Per-week (Monday start) sessions and unique users per environment."""
    return u.usage(_sessions(spark, folder), "week")


def usage_monthly(spark, folder):
    """Per-month sessions and unique users per environment."""
    return u.usage(_sessions(spark, folder), "month")


def usage_daily_total(spark, folder):
    """Per-day sessions and unique users across environments."""
    return u.usage(_sessions(spark, folder), "day", by_env=False)


def usage_weekly_total(spark, folder):
    """Per-week sessions and unique users across environments."""
    return u.usage(_sessions(spark, folder), "week", by_env=False)


def usage_monthly_total(spark, folder):
    """Per-month sessions and unique users across environments."""
    return u.usage(_sessions(spark, folder), "month", by_env=False)


def approx_usage_monthly(spark, folder):
    """Approximate (HyperLogLog) monthly unique users per environment."""
    return u.approx_unique_users(_sessions(spark, folder), "month")


def approx_total_users(spark, folder):
    """Approximate (HyperLogLog) weekly unique users across environments."""
    return u.approx_unique_users(_sessions(spark, folder), "week", by_env=False)


def package_usage_by_env(spark, folder):
    """All-time session-package pairs per environment and package."""
    return u.package_usage_by_env(_sessions(spark, folder), _packages(spark, folder))


def package_ranking_by_env(spark, folder):
    """Packages ranked within each environment by all-time uses, ties by name."""
    return u.package_ranking_by_env(_sessions(spark, folder), _packages(spark, folder))


def sessions_by_env(spark, folder):
    """Stored session rows per environment."""
    return u.sessions_by_env(_sessions(spark, folder))


def session_count(spark, folder):
    """The number of stored session rows."""
    return u.session_count(_sessions(spark, folder))


def store_constraint_violations(spark, folder):
    """Every violation of the store's keys and not-null rules."""
    return violations(_sessions(spark, folder), _packages(spark, folder))


def active_users_by_env(spark, folder):
    """Daily active users of the chosen environment in the report window."""
    return reports.active_users_by_env(_sessions(spark, folder), DAY_WINDOW_START, WINDOW_END, CHOSEN_ENV)


def sessions_over_time(spark, folder):
    """Daily sessions per environment in the report window."""
    return reports.sessions_over_time(_sessions(spark, folder), DAY_WINDOW_START, WINDOW_END)


def top_users(spark, folder):
    """The 30 users with most session rows in the report window."""
    return reports.top_users(_sessions(spark, folder), _packages(spark, folder), WINDOW_START, WINDOW_END)


def unique_users_by_env(spark, folder):
    """Distinct users per environment in the report window, largest first."""
    return reports.unique_users_by_env(_sessions(spark, folder), WINDOW_START, WINDOW_END)


def all_packages_by_env(spark, folder):
    """The package ranking without underscore names (ranks kept)."""
    return reports.all_packages_by_env(_sessions(spark, folder), _packages(spark, folder))


def key_package_usage(spark, folder):
    """Daily distinct users of each watched package in the report window."""
    return reports.key_package_usage(_sessions(spark, folder), _packages(spark, folder),
                                     start=WINDOW_START, end=WINDOW_END)


def key_package_totals(spark, folder):
    """Watched-package users and sessions per environment in the report window."""
    return reports.key_package_totals(_sessions(spark, folder), _packages(spark, folder),
                                      start=WINDOW_START, end=WINDOW_END)


def package_adoption(spark, folder):
    """Weekly new and cumulative adopters of the watched packages per environment."""
    return reports.package_adoption(_sessions(spark, folder), _packages(spark, folder))


def env_moves(spark, folder):
    """For every two environments: shared users, and those who left one before starting the other."""
    return reports.env_moves(_sessions(spark, folder))


def tracked_package_usage(spark, folder):
    """How much each tracked package spec is used, unused ones included."""
    return reports.tracked_package_usage(tracked_specs(_t(spark, folder, "package_specs"), TRACKED_SPECS), _sessions(spark, folder), _packages(spark, folder))


def ingest_run_health(spark, folder):
    """Bad rows, half-stored events and pauses of the ingest runs."""
    return reports.ingest_run_health(_t(spark, folder, "ingest_runs"))


def total_users(spark, folder):
    """Distinct users across all environments in the report window."""
    return reports.total_users(_sessions(spark, folder), WINDOW_START, WINDOW_END)


def list_envs(spark, folder):
    """Every stored environment, sorted."""
    return reports.list_envs(_sessions(spark, folder))


def user_package_counts(spark, folder):
    """Distinct packages per user of the chosen environment in the report window."""
    return reports.user_package_counts(_sessions(spark, folder), _packages(spark, folder),
                                       WINDOW_START, WINDOW_END, CHOSEN_ENV)


def register_views(spark, folder):
    """Register the tables and usage views; their row counts through SQL."""
    names = register_all(spark, _sessions(spark, folder), _packages(spark, folder), _t(spark, folder, "ingest_runs"))
    return view_row_counts(spark, names)
