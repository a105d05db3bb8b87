"""Usage views over the stored sessions and session packages.

``sessions`` in the rollups counts distinct *fingerprints*: the text
``env|user|pid|executable|prefix|day`` with nulls as empty strings.  Ingested
rows have null process fields, so for them a fingerprint is a user-day; rows
loaded from elsewhere may hold several processes per user-day.  Distinct
users never add up across periods or environments, so every grain is
computed from session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def fingerprint(sessions_day: Column | None = None) -> Column:
    """The MD5 of a session's fingerprint text (day = UTC date of event_time)."""
    day = F.date_format(F.to_date("event_time"), "yyyy-MM-dd") if sessions_day is None else sessions_day
    text = F.concat_ws("|", F.coalesce(F.col("env_name"), F.lit("")),
                       F.coalesce(F.col("user_id"), F.lit("")),
                       F.coalesce(F.col("pid").cast("string"), F.lit("")),
                       F.coalesce(F.col("sys_executable"), F.lit("")),
                       F.coalesce(F.col("sys_prefix"), F.lit("")), day)
    return F.md5(text)


def period_start(grain: str) -> Column:
    """First day (a date) of the UTC day, Monday-start week or month of event_time."""
    if grain == "day":
        return F.to_date("event_time")
    if grain in ("week", "month"):
        return F.to_date(F.date_trunc(grain, F.col("event_time")))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def daily_usage(sessions: DataFrame) -> DataFrame:
    """Per (UTC midnight ``day`` as a timestamp, env): sessions and active users."""
    return (sessions.groupBy(F.date_trunc("day", F.col("event_time")).alias("day"), "env_name")
            .agg(F.count_distinct(fingerprint()).alias("sessions"),
                 F.count_distinct("user_id").alias("active_users")))


def usage(sessions: DataFrame, grain: str, by_env: bool = True) -> DataFrame:
    """Sessions and unique users per period (``period_start``), per env or overall."""
    keys = [period_start(grain).alias("period_start")] + (["env_name"] if by_env else [])
    return (sessions.groupBy(*keys)
            .agg(F.count_distinct(fingerprint()).alias("sessions"),
                 F.count_distinct("user_id").alias("unique_users")))


def approx_unique_users(sessions: DataFrame, grain: str, by_env: bool = True,
                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of unique users per period; the set of rows is exact."""
    keys = [period_start(grain).alias("period_start")] + (["env_name"] if by_env else [])
    return sessions.groupBy(*keys).agg(F.approx_count_distinct("user_id", rsd).alias("approx_unique_users"))


def join_session_packages(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Inner join on event_hash: one row per session-package pair."""
    return sessions.join(packages.select("event_hash", "package_name"), "event_hash", "inner")


def package_daily_usage(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Per (day, env, package): joined rows and distinct users."""
    joined = join_session_packages(sessions.select("event_hash", "event_time", "env_name", "user_id"), packages)
    return (joined.groupBy(F.date_trunc("day", F.col("event_time")).alias("day"), "env_name", "package_name")
            .agg(F.count(F.lit(1)).alias("package_uses"),
                 F.count_distinct("user_id").alias("users_using_package")))


def package_usage_by_env(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """All-time session-package pairs per (env, package)."""
    joined = join_session_packages(sessions.select("event_hash", "env_name"), packages)
    return joined.groupBy("env_name", "package_name").agg(F.count(F.lit(1)).alias("package_uses"))


def rank_packages(usage_by_env: DataFrame) -> DataFrame:
    """Add ``package_rank`` per env: uses descending, then name (binary), no ties."""
    w = Window.partitionBy("env_name").orderBy(F.desc("package_uses"), F.asc("package_name"))
    return usage_by_env.withColumn("package_rank", F.dense_rank().over(w).cast("long"))


def package_ranking_by_env(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Packages ranked within each environment by all-time uses."""
    return rank_packages(package_usage_by_env(sessions, packages))


def sessions_by_env(sessions: DataFrame) -> DataFrame:
    """Stored session rows per environment (rows, not fingerprints)."""
    return sessions.groupBy("env_name").agg(F.count(F.lit(1)).alias("n_sessions"))


def session_count(sessions: DataFrame) -> DataFrame:
    """The number of stored session rows, as one row."""
    return sessions.agg(F.count(F.lit(1)).alias("n_sessions"))
