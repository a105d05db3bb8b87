"""The rule ensemble on documents kept from learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from envpulse.llm import jobs, quality


def test_held_out_accuracy(spark, sf001):
    labels = jobs.table(spark, sf001, "labels").where("quality is not null").select("doc_id", "quality")
    found = jobs.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_awkward_rows(spark, awkward, no_documents):
    marked = awkward.withColumn("label", F.when(F.col("doc_id") < 3, 1).when(F.col("doc_id") > 5, 0))
    for labelled in (marked, marked.where("label = 1"), no_documents.withColumn("label", F.lit(1))):
        rules = quality.fit_rules(labelled)
        scores = [r[0] for r in awkward.select(rules.score(F.col("text"))).collect()]
        assert len(scores) == awkward.count() and all(0 <= s <= 1 for s in scores)
    assert no_documents.select(rules.score(F.col("text"))).count() == 0


def test_few_texts_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 200)
    named = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 'A GOOD text.', '#### 1234') AS text", "int(id % 2 = 0) AS label")
    for labelled in (named, named.drop("id")):  # without ids, the copies are drawn together or not at all
        rules = quality.fit_rules(labelled)
        good, bad = (named.where(f"id = {k}").select(rules.score(F.col("text"))).first()[0] for k in (0, 1))
        assert good > 0.9 > 0.1 > bad if labelled is named else 0 <= bad <= good <= 1
