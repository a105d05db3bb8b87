"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in ``order`` over the whole DataFrame.

    ``row_number()`` over an unpartitioned window moves every row into one
    task.  Here the rows are range-sorted across partitions, each partition
    is counted, and the (small) table of per-partition counts gives every
    partition its starting offset.  Ties in ``order`` are numbered in an
    arbitrary but fixed order.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
            .drop("_part", "_mono", "_offset", "_first"))


# Largest number of rows a parameter-sized side (the first N files, the top N
# users) may have and still be broadcast; beyond it the join shuffles.
BROADCAST_ROWS_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` is known to hold at most BROADCAST_ROWS_LIMIT rows."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS_LIMIT else df


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once before later filters see them.

    Catalyst pushes a filter below a projection by substituting each column
    with its defining expression.  For columns built from a parsed JSON value
    or regex captures, every reference in the filter then re-parses, and
    stacked projections multiply the copies.  Passing the row through a
    one-element ``inline`` generator keeps the columns as computed values:
    filters above stop here and the projection below runs once per row.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols))))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    A small input file can arrive as one or two splits, which would leave
    every other core idle during parsing.  Large inputs already have many
    splits and pass through unchanged (no shuffle).  ``df`` is a plain read:
    counting the partitions of a plan with a shuffle would run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
