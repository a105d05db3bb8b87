"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; the result of a stage is written as Parquet and read again
as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import new_work_dir
from envpulse.llm import decontamination, jobs, language_id, packing, pseudonyms, simhash


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever characters their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language.

    Languages are learned from the labelled documents; where none has a label,
    no language can be told and all documents stay.
    """
    learned = language_id.language_dictionaries(docs)
    if not learned:
        return docs
    return language_id.identify_language(docs, learned).where("lang_sure").select(*columns_of(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    # Names longer than any input column's can't clash with one.
    mark, kept_id, kept_hash = (name + "_" * max(map(len, docs.columns)) for name in ("row_hash", "kept_id", "kept_hash"))
    marked = docs.withColumn(mark, F.xxhash64(*columns_of(docs)))
    groups = simhash.near_duplicates(marked.select("doc_id", "text", mark))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(mark).alias("hash"))).alias("first")
    kept = groups.groupBy("component").agg(first).select(F.col("first.doc_id").alias(kept_id), F.col("first.hash").alias(kept_hash))
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(mark) == F.col(kept_hash))
    # Rows equal in every column are copies too, and have met on the join's keys already.
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", mark]).select(*columns_of(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in a benchmark item."""
    found = decontamination.find_benchmark_matches(docs, jobs.table(spark, folder, "benchmark"))
    return decontamination.benchmark_overlap(found).where(~F.col("contaminated")).select(*columns_of(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark)).select(*columns_of(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("pseudonyms", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the shared work folder."""
    docs, work = jobs.table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
