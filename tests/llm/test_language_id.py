"""Language identification on documents kept from learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from envpulse.llm import jobs, language_id


def test_held_out_documents_are_recognised(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(jobs.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right, sure = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("lang_sure").cast("int"))).first()
    assert right > 0.95 and sure > 0.98
    assert found.where("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_copies_do_not_thin_out_the_sample(spark):
    texts = spark.range(1000).select(F.concat(F.lit("text number "), "id").alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(3_300_000).select(F.lit("the same again").alias("text"), F.lit("en").alias("lang"))
    learned = language_id.language_dictionaries(texts.union(copies))
    assert learned["en"].count(b"text number") > 300


def test_short_texts_are_told_apart(spark, sf001):
    compressors = language_id.Compressors(jobs.learned_languages(spark, sf001))
    short = jobs.table(spark, sf001, "documents").where("length(text) between 12 and 60 and lang is not null").select("text", "lang").collect()
    found = [compressors.predict(r["text"]) for r in short if language_id.LETTER.search(r["text"])]
    assert found and all(margin >= language_id.MIN_MARGIN for _, margin in found)


def test_awkward_rows(spark, awkward, no_documents):
    learned = language_id.language_dictionaries(awkward)
    assert set(learned) == {"en", "fr"}
    found = language_id.identify_language(awkward, learned)
    assert found.count() == awkward.count() and found.columns[:5] == awkward.columns
    unknown = {(r.doc_id, r.lang_score, r.lang_sure) for r in found.where("lang_pred = 'und'").collect()}
    assert unknown == {(2, 0.0, False), (3, 0.0, False), (4, 0.0, False), (7, 0.0, False)}
    assert language_id.language_dictionaries(no_documents) == {}
    assert language_id.identify_language(awkward, {}).where("lang_pred <> 'und'").count() == 0
    assert language_id.identify_language(no_documents, learned).count() == 0
