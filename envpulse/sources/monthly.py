"""Plain Parquet tables in one folder for each month.

Rows lie in ``<path>/month=<month>/version=<n>/``.  Appending adds files to the
current version of the months concerned.  A rewrite puts new versions beside
the old ones, for as few months as it touches; nothing is overwritten or
deleted, so a table may be rewritten from its own rows and whoever reads it goes
on with the files seen first.  A version counts once it holds the file
``_done``, so a rewrite that was stopped leaves the months as they were.  One
writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

DONE = "_done"


def month_of(time: Column) -> Column:
    """The month's folder name: ``2024-05``."""
    return F.date_format(time, "yyyy-MM")


class MonthlyTable:
    """A table below ``path`` with the columns of ``schema``; rows to write have a ``month`` too."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, sort_by: str | None = None):
        self.spark, self.path, self.schema, self.sort_by = spark, path.rstrip("/"), schema, sort_by

    def _versions(self, name: str = "") -> dict[str, int]:
        """The newest version of each month, of those that hold the file ``name``."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/month=*/version=*{name}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        newest: dict[str, int] = {}
        for status in found:
            folder = status.getPath().getParent() if name else status.getPath()
            month = folder.getParent().getName().removeprefix("month=")
            newest[month] = max(newest.get(month, 0), int(folder.getName().removeprefix("version=")))
        return newest

    def versions(self) -> dict[str, int]:
        """The current version of each month."""
        return self._versions(f"/{DONE}")

    def read(self, months: list[str] | None = None, with_month: bool = False) -> DataFrame:
        """The rows of all months, or of those given; other months' folders aren't even listed."""
        current = {m: v for m, v in self.versions().items() if months is None or m in months}
        schema = StructType([*self.schema]).add("month", StringType())
        columns = schema.names if with_month else self.schema.names
        if not current:
            return self.spark.createDataFrame([], schema).select(*columns)
        folders = [f"{self.path}/month={m}/version={v}" for m, v in sorted(current.items())]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*columns)

    def _write(self, rows: DataFrame, versions: dict[str, int], otherwise: dict[str, int]) -> None:
        """Write each month's rows into its version: from ``versions``, else one after that in ``otherwise``, else the first."""
        known = {**{m: v + 1 for m, v in otherwise.items()}, **versions}
        numbers = F.lit(1)
        if known:
            numbers = F.coalesce(F.create_map(*[F.lit(x) for item in known.items() for x in item])[F.col("month")], numbers)
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema], "month", numbers.alias("version"))
        out = out.sortWithinPartitions("month", "version", *([self.sort_by] if self.sort_by else []))
        out.write.mode("append").partitionBy("month", "version").parquet(self.path)

    def _finish(self, months: dict[str, int]) -> None:
        for month, version in months.items():
            done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/month={month}/version={version}/{DONE}")
            done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done, True).close()

    def append(self, rows: DataFrame) -> None:
        """Add rows; they must not be read from this table's current files."""
        current, before = self.versions(), self._versions()
        self._write(rows, current, before)
        self._finish({m: v for m, v in self._versions().items() if m not in current})

    def replace(self, rows: DataFrame, months: list[str] | None = None) -> None:
        """Make ``rows`` the only ones of ``months`` (default: of the whole table); a month without rows becomes empty."""
        before = self._versions()
        self._write(rows, {}, before)
        new = {m: v for m, v in self._versions().items() if v > before.get(m, 0)}
        gone = set(before if months is None else months) - set(new)
        self._finish(new | {m: before.get(m, 0) + 1 for m in gone})

    def compact(self, max_files: int = 8) -> list[str]:
        """Rewrite the months whose rows lie in more than ``max_files`` files as one file for each core at most; returns them."""
        files = self.read(with_month=True).select("month", F.input_file_name().alias("file")).distinct().groupBy("month").count()
        crowded = [r["month"] for r in files.where(F.col("count") > max_files).collect()]
        if crowded:
            parts = F.pmod(F.xxhash64(*self.schema.names), F.lit(max(1, max_files // 2)))
            self.replace(self.read(crowded, with_month=True).repartition("month", parts), crowded)
        return crowded
