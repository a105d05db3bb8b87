"""Ad-hoc SQL: the stored tables and the ten usage views as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.operators import usage as u

TABLE_VIEWS = ("env_sessions", "session_packages", "ingest_runs")
USAGE_VIEWS = ("daily_usage", "package_daily_usage", "usage_daily", "usage_weekly", "usage_monthly",
               "usage_daily_total", "usage_weekly_total", "usage_monthly_total",
               "package_usage_by_env", "package_ranking_by_env")


def usage_views(sessions: DataFrame, packages: DataFrame) -> dict[str, DataFrame]:
    """The ten usage views as DataFrames, by name."""
    return {
        "daily_usage": u.daily_usage(sessions),
        "package_daily_usage": u.package_daily_usage(sessions, packages),
        "usage_daily": u.usage(sessions, "day"),
        "usage_weekly": u.usage(sessions, "week"),
        "usage_monthly": u.usage(sessions, "month"),
        "usage_daily_total": u.usage(sessions, "day", by_env=False),
        "usage_weekly_total": u.usage(sessions, "week", by_env=False),
        "usage_monthly_total": u.usage(sessions, "month", by_env=False),
        "package_usage_by_env": u.package_usage_by_env(sessions, packages),
        "package_ranking_by_env": u.package_ranking_by_env(sessions, packages),
    }


def register_views(spark: SparkSession, sessions: DataFrame, packages: DataFrame,
                   runs: DataFrame, prefix: str = "") -> list[str]:
    """Register the tables and views under fixed names; repeating it is harmless."""
    names = []
    for name, df in {"env_sessions": sessions, "session_packages": packages, "ingest_runs": runs,
                     **usage_views(sessions, packages)}.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``(view_name, n_rows)`` for registered views, computed through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM `{n}`") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("n_rows").cast("long"))
