"""The log tree ``<root>/<env>/<user>/imports.jsonl``.

A tree is given either as a real folder (read with Spark's text source) or as
two tables: a listing ``(path, kind, modified_at)`` and physical lines
``(path, line_no, text)``, paths relative to the root.  Both become a
:class:`LogTree`, whose scan keeps regular files named exactly
``imports.jsonl`` exactly two folders below the root.  Folder names are data:
the first is the environment, the second the user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpulse.operators.ordering import broadcast_if_small, global_row_number
from envpulse.schemas import LOG_FILES, LOG_LINES

SCANNED_PATH = r"^[^/]+/[^/]+/imports\.jsonl$"

LINE_COLUMNS = ["source_file", "source_line", "env_name", "path_user", "value"]


def path_order(path: Column) -> Column:
    """Sort key comparing paths part by part, each part by code points.

    ``ocean/x`` sorts before ``ocean-1/x`` (whole-string order would put
    ``-`` first); UTF-8 byte order equals code-point order.
    """
    return F.split(path, "/")


class MissingLogRoot(FileNotFoundError):
    """The log root does not exist and a missing root was not allowed."""


@dataclass(frozen=True)
class LogTree:
    """A log tree as a listing and its lines (paths relative to ``root``)."""

    listing: DataFrame
    lines: DataFrame
    root: str = "/logs"

    def _source_file(self, path: Column) -> Column:
        return F.concat(F.lit(self.root.rstrip("/") + "/"), path)

    def files(self) -> DataFrame:
        """Scanned files, empty ones included: path, source_file, env, user, modified_at."""
        parts = F.split("path", "/")
        return (self.listing
                .where((F.col("kind") == "file") & F.col("path").rlike(SCANNED_PATH))
                .select("path", self._source_file(F.col("path")).alias("source_file"),
                        F.element_at(parts, 1).alias("env_name"),
                        F.element_at(parts, 2).alias("path_user"),
                        "modified_at"))

    def scan(self) -> DataFrame:
        """One row per physical line of a scanned file, blank and bad lines included.

        Lines only belong to files, so the path rule alone selects them; no
        join with the listing is needed.
        """
        parts = F.split("path", "/")
        return (self.lines
                .where(F.col("path").rlike(SCANNED_PATH))
                .select(self._source_file(F.col("path")).alias("source_file"),
                        F.col("line_no").alias("source_line"),
                        F.element_at(parts, 1).alias("env_name"),
                        F.element_at(parts, 2).alias("path_user"),
                        F.col("text").alias("value")))

    def ranked_files(self) -> DataFrame:
        """Scanned files with ``file_rank``, 1 for the first in part-by-part path order."""
        return global_row_number(self.files(), [path_order(F.col("path"))], "file_rank")

    def first_files(self, n: int) -> "LogTree":
        """The tree restricted to its first ``n`` files; ``n <= 0`` keeps all."""
        if n <= 0:
            return self
        kept = broadcast_if_small(self.ranked_files().where(F.col("file_rank") <= n).select("path"), n)
        return LogTree(self.listing.join(kept, "path", "left_semi"),
                       self.lines.join(kept, "path", "left_semi"), self.root)

    def modified_after(self, instant: str) -> "LogTree":
        """The tree restricted to files modified strictly after ``instant`` (UTC)."""
        listing = self.listing.where(F.col("modified_at") > F.to_timestamp(F.lit(instant)))
        kept = LogTree(listing, self.lines, self.root).files().select("path")
        return LogTree(listing, self.lines.join(kept, "path", "left_semi"), self.root)

    def line_counts(self) -> DataFrame:
        """Physical lines per scanned file (0 for empty files)."""
        counts = (self.lines.where(F.col("path").rlike(SCANNED_PATH))
                  .groupBy("path").agg(F.count(F.lit(1)).alias("n_lines")))
        return (self.files().join(counts, "path", "left")
                .select("path", "source_file", "env_name", "path_user",
                        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")))


def log_tree_from_tables(listing: DataFrame, lines: DataFrame, root: str = "/logs") -> LogTree:
    """A tree given as a listing table and a lines table."""
    return LogTree(listing.select(*LOG_FILES.fieldNames()), lines.select(*LOG_LINES.fieldNames()), root)


def number_lines(lines: DataFrame, file_col: str, raw: DataFrame | None = None) -> DataFrame:
    """1-based physical line numbers for rows read by Spark's text source.

    ``lines`` needs ``block_start`` (``_metadata.file_block_start``) and
    ``row_id`` (``monotonically_increasing_id()`` taken right after the
    scan).  Each file split is read in order inside one task, so a row's
    number is its position in the split plus the lines of earlier splits of
    the same file.  Each file and each partition of ``raw``, the plain scan, adds
    one split at most; while these are few, their table is sent to the lines,
    which then stay where they are.  Without ``raw`` Spark chooses the join.
    """
    splits = lines.groupBy(file_col, "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first"))
    before = Window.partitionBy(file_col).orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    splits = splits.drop("_n")
    if raw is not None:
        splits = broadcast_if_small(splits, len(raw.inputFiles()) + raw.rdd.getNumPartitions())
    return (lines.join(splits, [file_col, "block_start"])
            .withColumn("line_no", (F.col("_offset") + F.col("row_id") - F.col("_first") + 1).cast("int"))
            .drop("_offset", "_first", "block_start", "row_id"))


def _decoded_path(uri: Column) -> Column:
    # _metadata.file_path is a percent-encoded URI; '+' must survive decoding.
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def read_log_tree(spark: SparkSession, root: str, allow_missing: bool = False) -> LogTree:
    """Read a real log tree below ``root``.

    A missing root raises :class:`MissingLogRoot` unless ``allow_missing``,
    which gives an empty tree, as does a root with no matching files.
    """
    root = root.rstrip("/")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    empty = LogTree(spark.createDataFrame([], LOG_FILES), spark.createDataFrame([], LOG_LINES), root)
    if not fs.exists(jvm_path):
        if allow_missing:
            return empty
        raise MissingLogRoot(f"log root not found: {root}")
    try:
        raw = (spark.read.option("pathGlobFilter", "imports.jsonl")
               .text(f"{root}/*/*/imports.jsonl"))
    except Exception as exc:  # no file matched the glob
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty
        raise
    root_uri = fs.makeQualified(jvm_path).toUri().getPath().rstrip("/")
    rel = F.regexp_replace(_decoded_path(F.col("_metadata.file_path")),
                           "^" + _regex_literal(root_uri) + "/", "")
    lines = raw.select(rel.alias("path"), F.col("_metadata.file_block_start").alias("block_start"),
                       F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("text"))
    numbered = number_lines(lines, "path", raw).select("path", "line_no", "text")
    # The listing (empty files included) with modification times, from one
    # glob over the two folder levels, as Spark's own file index lists it.
    statuses = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*/imports.jsonl")) or []
    files = [(st.getPath().toUri().getPath()[len(root_uri) + 1:], "file" if st.isFile() else "dir",
              st.getModificationTime()) for st in statuses]
    listing = (spark.createDataFrame(files, "path string, kind string, ms long")
               .select("path", "kind", F.timestamp_millis("ms").alias("modified_at")))
    return LogTree(listing, numbered, root)


def _regex_literal(text: str) -> str:
    return "\\Q" + text + "\\E"
