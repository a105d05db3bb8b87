"""The stages on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from envpulse.llm import jobs


def kept_by(spark, stage, docs, folder) -> set:
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return {tuple(r) for r in found.collect()}


def test_stages_keep_columns_of_any_name(spark, sf001):
    docs = (jobs.table(spark, sf001, "documents").where("doc_id < 60").withColumn("a.b", F.col("doc_id") + 1).withColumn("row_hash", F.lit(7))
            .withColumn("kept_id", F.lit(8)).withColumn("fp", F.lit(9)))
    given = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = kept_by(spark, stage, docs, sf001)
        assert kept and kept <= given
    assert {r[0] for r in kept_by(spark, corpus_pipeline.without_personal_data, docs, sf001)} == {r[0] for r in given}


def test_documents_without_language_labels_stay(spark, sf001):
    docs = jobs.table(spark, sf001, "documents").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, sf001).count() == docs.count()


def test_one_document_of_each_group_stays(spark, sf001):
    text = " ".join(f"word{k}" for k in range(80))
    docs = spark.createDataFrame([(3, text), (2, text), (2, text), (None, text), (5, "something else entirely"), (None, "no id here")], "doc_id bigint, text string")
    assert kept_by(spark, corpus_pipeline.one_of_each_group, docs, sf001) == {(2, text), (5, "something else entirely"), (None, "no id here")}


def test_awkward_rows(spark, awkward, no_documents, sf001):
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, awkward, sf001).count()
        assert stage(spark, no_documents, sf001).count() == 0
