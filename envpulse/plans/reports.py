"""Dashboard reports: parameterised DataFrames over the stored tables.

Every report takes typed filter arguments instead of interpolated SQL:

- ``start``/``end``: an inclusive range on ``event_time`` (UTC).  Stored
  times are midnights, so a range starting at noon excludes that whole day.
  ``None`` leaves that side open.
- ``env``: one environment, or ``None`` (also ``"all"`` / ``"__all"``) for all.
- ``names``: the watch list of package names (exact, case-sensitive).

Filters are applied to stored columns so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.operators.ordering import broadcast_if_small
from envpulse.operators.usage import daily_usage, package_ranking_by_env

ALL_ENVS = (None, "all", "__all")
WATCHED_PACKAGES = ("tidewatch", "gridwarp", "fluxcore", "seamap")


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def filter_time(df: DataFrame, start: str | None, end: str | None, col: str = "event_time") -> DataFrame:
    """Keep rows with ``start <= col <= end`` (either bound may be None)."""
    if start is not None:
        df = df.where(F.col(col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(col) <= _ts(end))
    return df


def filter_env(df: DataFrame, env: str | None) -> DataFrame:
    """Keep one environment, or everything for the 'all' choice."""
    return df if env in ALL_ENVS else df.where(F.col("env_name") == env)


def filter_packages(packages: DataFrame, names) -> DataFrame:
    """Keep the watch list's package names (exact, case-sensitive); pushed to the scan."""
    return packages.where(F.col("package_name").isin(list(names)))


def filter_day_range(sessions: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Sessions whose UTC day (midnight) lies in [start, end].

    The bound on the truncated day is rewritten as a bound on event_time
    itself, which the Parquet scan can use, and then checked exactly.
    """
    day = F.date_trunc("day", F.col("event_time"))
    if start is not None:
        sessions = sessions.where(F.col("event_time") >= _ts(start)).where(day >= _ts(start))
    if end is not None:
        next_day = F.date_add(F.to_date(_ts(end)), 1).cast("timestamp")
        sessions = sessions.where(F.col("event_time") < next_day).where(day <= _ts(end))
    return sessions


def active_users_by_env(sessions: DataFrame, start=None, end=None, env=None) -> DataFrame:
    """Daily active users per environment: (time, env_name, active_users)."""
    s = filter_env(filter_day_range(sessions, start, end), env)
    return (daily_usage(s).select(F.col("day").alias("time"), "env_name", "active_users")
            .orderBy("time", "env_name"))


def sessions_over_time(sessions: DataFrame, start=None, end=None, env=None) -> DataFrame:
    """Daily sessions (fingerprints) per environment: (time, env_name, sessions)."""
    s = filter_env(filter_day_range(sessions, start, end), env)
    return (daily_usage(s).select(F.col("day").alias("time"), "env_name", "sessions")
            .orderBy("time", "env_name"))


def user_package_counts(sessions: DataFrame, packages: DataFrame, start=None, end=None,
                        env=None) -> DataFrame:
    """Distinct packages per user over the user's filtered sessions; 0 when none."""
    s = filter_env(filter_time(sessions, start, end), env).select("event_hash", "user_id")
    users = s.select("user_id").distinct()
    counts = (s.join(packages.select("event_hash", "package_name"), "event_hash")
              .groupBy("user_id").agg(F.count_distinct("package_name").alias("unique_packages")))
    return (users.join(counts, "user_id", "left")
            .select("user_id", F.coalesce("unique_packages", F.lit(0)).cast("long").alias("unique_packages")))


def top_users(sessions: DataFrame, packages: DataFrame, start=None, end=None, env=None,
              n: int = 30) -> DataFrame:
    """The n users with most session rows: (user_id, sessions, unique_packages, last_seen).

    Ties are broken by user_id.  The package join runs only for the chosen n
    users (broadcast while n is small), not for every user in range.
    """
    s = filter_env(filter_time(sessions, start, end), env)
    top = (s.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("sessions"), F.max("event_time").alias("last_seen"))
           .orderBy(F.desc("sessions"), F.asc("user_id")).limit(n))
    top_sessions = s.select("event_hash", "user_id").join(broadcast_if_small(top.select("user_id"), n), "user_id")
    counts = (top_sessions.join(packages.select("event_hash", "package_name"), "event_hash")
              .groupBy("user_id").agg(F.count_distinct("package_name").alias("unique_packages")))
    return (top.join(counts, "user_id", "left")
            .select("user_id", "sessions",
                    F.coalesce("unique_packages", F.lit(0)).cast("long").alias("unique_packages"),
                    "last_seen")
            .orderBy(F.desc("sessions"), F.asc("user_id")))


def unique_users_by_env(sessions: DataFrame, start=None, end=None, env=None) -> DataFrame:
    """Distinct users per environment, largest first."""
    s = filter_env(filter_time(sessions, start, end), env)
    return (s.groupBy("env_name").agg(F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.desc("unique_users"), F.asc("env_name")))


def all_packages_by_env(sessions: DataFrame, packages: DataFrame, env=None) -> DataFrame:
    """The package ranking without '_' names, ranks kept as computed (gaps allowed)."""
    ranked = filter_env(package_ranking_by_env(filter_env(sessions, env), packages), env)
    return (ranked.where(F.substring("package_name", 1, 1) != "_")
            .orderBy("env_name", "package_rank"))


def _watched_pairs(sessions, packages, names, start, end, env):
    s = filter_env(filter_time(sessions, start, end), env).select("event_hash", "event_time", "env_name", "user_id")
    p = filter_packages(packages, names).select("event_hash", "package_name")
    return s.join(p, "event_hash")


def key_package_usage(sessions: DataFrame, packages: DataFrame, names=WATCHED_PACKAGES, start=None,
                      end=None, env=None) -> DataFrame:
    """Daily distinct users of each watched package: (time, package_name, unique_users)."""
    pairs = _watched_pairs(sessions, packages, names, start, end, env)
    return (pairs.groupBy(F.date_trunc("day", F.col("event_time")).alias("time"), "package_name")
            .agg(F.count_distinct("user_id").alias("unique_users"))
            .orderBy("time", "package_name"))


def key_package_totals(sessions: DataFrame, packages: DataFrame, names=WATCHED_PACKAGES, start=None,
                       end=None, env=None) -> DataFrame:
    """Watched-package totals per env: (env_name, package_name, unique_users, total_sessions)."""
    pairs = _watched_pairs(sessions, packages, names, start, end, env)
    return (pairs.groupBy("env_name", "package_name")
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.count(F.lit(1)).alias("total_sessions"))
            .orderBy(F.desc("total_sessions"), F.asc("env_name"), F.asc("package_name")))


def package_adoption(sessions: DataFrame, packages: DataFrame, names=WATCHED_PACKAGES,
                     env=None) -> DataFrame:
    """Weekly new adopters of watched packages per environment.

    A user adopts a package in an environment in the (Monday-start, UTC)
    week of their first session using it there.  One row per (period_start,
    env_name, package_name) with adopters: ``new_users`` that week and
    ``total_users``, the running count of adopters so far.  The first-use
    aggregation is keyed by user, so a heavily used package spreads over
    many tasks; the running total is a window over one package's weeks.
    """
    s = filter_env(sessions, env).select("event_hash", "event_time", "env_name", "user_id")
    pairs = s.join(filter_packages(packages, names).select("event_hash", "package_name"), "event_hash")
    first_use = pairs.groupBy("env_name", "package_name", "user_id").agg(F.min("event_time").alias("first_used"))
    weekly = (first_use.groupBy(F.to_date(F.date_trunc("week", F.col("first_used"))).alias("period_start"),
                                "env_name", "package_name")
              .agg(F.count(F.lit(1)).alias("new_users")))
    running = Window.partitionBy("env_name", "package_name").orderBy("period_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (weekly.withColumn("total_users", F.sum("new_users").over(running).cast("long"))
            .orderBy("env_name", "package_name", "period_start"))


def total_users(sessions: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct users in range across all environments; one row, 0 when empty."""
    return filter_time(sessions, start, end).agg(F.count_distinct("user_id").alias("total_users"))


def list_envs(sessions: DataFrame) -> DataFrame:
    """Every stored environment name, sorted by code points."""
    return sessions.select("env_name").distinct().orderBy("env_name")


def env_moves(sessions: DataFrame) -> DataFrame:
    """For every ordered pair of environments: shared users, and those who left the first before they started the second.

    Each user's sessions shrink to one first and last day per environment before
    environments are paired, so a user has as many rows as environments at most.
    """
    day = F.to_date("event_time")
    stays = sessions.groupBy("user_id", "env_name").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    visited = stays.groupBy("user_id").agg(F.collect_list(F.struct("env_name", "first", "last")).alias("stays"))
    pairs = (visited.where(F.size("stays") > 1).select(F.explode("stays").alias("a"), "stays").select("a", F.explode("stays").alias("b"))
             .where(F.col("a.env_name") != F.col("b.env_name")))
    return (pairs.groupBy(F.col("a.env_name").alias("from_env"), F.col("b.env_name").alias("to_env"))
            .agg(F.count(F.lit(1)).alias("shared_users"), F.count_if(F.col("a.last") < F.col("b.first")).alias("moved_users")))


def tracked_package_usage(specs: DataFrame, sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Sessions, users and last use of every tracked spec (``spec_name, package_name``), unused ones included.

    A session counts once for a spec, whichever of its names it used.
    """
    listed = specs.count()
    used = packages.select("event_hash", "package_name").join(broadcast_if_small(specs, listed), "package_name").select("event_hash", "spec_name").distinct()
    found = (used.join(sessions.select("event_hash", "user_id", "event_time"), "event_hash").groupBy("spec_name")
             .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("unique_users"), F.max("event_time").alias("last_used")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return specs.select("spec_name").distinct().join(found, "spec_name", "left").select("spec_name", zero("sessions"), zero("unique_users"), "last_used")


def ingest_run_health(runs: DataFrame) -> DataFrame:
    """Per ingest run: share of bad rows, events stored only in part, hours since the run before; cleanup runs are left out.

    The audit has one row for each run, so ordering them in one task is cheap.
    """
    before = F.lag("run_at").over(Window.orderBy("run_at", "id"))
    seconds = (F.unix_micros("run_at") - F.unix_micros(before)) / 1e6
    return (runs.where(~F.col("input_file").eqNullSafe("/dev/null"))
            .select("id", "run_at", (F.col("bad_rows") / F.nullif(F.col("rows_in_file"), F.lit(0))).alias("bad_share"),
                    (F.col("rows_parsed") + F.col("bad_rows") - F.col("rows_in_file")).alias("half_stored"), (seconds / 3600).alias("hours_since_previous")))
