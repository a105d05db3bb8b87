"""Token ids of a corpus as Parquet files that allow selective reads.

Rows lie in ascending document order, within and across files.  The ids are a
list column with dictionary pages (16 bits an id or fewer); row groups and
pages are small, and Spark's writer adds page indexes, so a reader that wants
a few documents, or only the metadata, skips the other pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from envpulse.llm.batches import append_columns
from envpulse.llm.token_encoding import WordEncoder, word_encoder

#: Bytes of a row group and of a page.
ROW_GROUP, PAGE = 16 << 20, 256 << 10


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, files: int, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 2, keeps_spaces: bool = True) -> None:
    """Encode every text and write ``doc_id, part, start_in_part, n_tokens, ids`` to ``path``.

    ``part`` numbers the files in document order and ``start_in_part`` counts
    the ids before the document in its file.  Null and empty texts have only
    the end id.  Documents with equal ids follow each other, ordered by text
    (null first); a null id comes before all others.  An empty input writes an
    empty table.  ``files`` is a target, as few distinct ids fill fewer.
    """
    key = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    # The hash lets rows that share an id spread over several files.
    key = key.withColumn("tie", F.xxhash64("text"))
    ordered = key.repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def start():
        encoder: WordEncoder = word_encoder(tokenizer, keeps_spaces)
        before, part = 0, TaskContext.get().partitionId()

        def compute(texts: pa.Array) -> list:
            nonlocal before
            flat, sizes = encoder.encode(texts, end_id)
            at = np.concatenate([[0], np.cumsum(sizes)])
            starts, before = before + at[:-1], before + int(at[-1])
            return [np.full(len(sizes), part), starts, sizes, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat.view(np.int32)))]

        return compute

    tokens = append_columns(ordered, "text", "part int, start_in_part bigint, n_tokens bigint, ids array<int>", start)
    (tokens.drop("text").write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP)
     .option("parquet.page.size", PAGE).option("parquet.enable.dictionary", "true").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before it.

    The offsets of the files come from their metadata columns alone; ids that
    a caller doesn't select are not read.
    """
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    # One row a file: small, whatever the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return (table.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


@F.pandas_udf(LongType())
def _crc32(ids):
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4")))


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list of ids as little-endian 32-bit integers."""
    return _crc32(ids)
