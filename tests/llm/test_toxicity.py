"""The two language models against plain formulas, and on texts kept from learning.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from envpulse.llm import jobs, toxicity

INSULTS = ["you rotten turnip", "silly turnip face", "what a turnip"]
ORDINARY = ["the cat sat down", "what a nice day", "you may sit here", "the turn is yours"]


def _chance(counts: Counter, lower, sequence: bytes) -> float:
    """Kneser-Ney: the last byte after those before it."""
    same = [n for s, n in counts.items() if s[:-1] == sequence[:-1]]
    if not same:
        return lower(sequence[1:])
    return (max(counts[sequence] - 0.75, 0) + 0.75 * len(same) * lower(sequence[1:])) / sum(same)


def _ratio_by_hand(texts, text):
    sequences = lambda t: [(b"   " + w + b" ")[k:k + 4] for w in (t or "").encode().split() for k in range(len(w) + 1)]
    by_label = defaultdict(Counter)
    for t, label in texts:
        by_label[label].update(sequences(t))
    kinds = {4: set().union(*by_label.values())}
    shared = {}
    for size in (3, 2, 1):
        shared[size] = Counter(s[1:] for s in kinds[size + 1])
        kinds[size] = set(shared[size])
    lower = lambda s: 1 / 256 if not s else _chance(shared[len(s)], lower, s)
    total = sum(log(_chance(by_label[1], lower, s) / _chance(by_label[0], lower, s)) for s in sequences(text) if s in kinds[4] )
    return total / (len(sequences(text)) + toxicity.NEUTRAL_LETTERS)


@pytest.mark.parametrize("rows_per_pass", [8_000_000, 100])
def test_ratio_follows_the_formulas(spark, monkeypatch, rows_per_pass):
    monkeypatch.setattr(toxicity, "ROWS_PER_PASS", rows_per_pass)
    texts = [*((t, 1) for t in INSULTS), *((t, 0) for t in ORDINARY), ("a nice turnip soup", None), (None, 0), ("", 1)]
    docs = spark.createDataFrame(texts, "text string, toxic int")
    for r in toxicity.append_ratio(docs, toxicity.learn_weights(docs)).collect():
        assert r.toxic_ratio == pytest.approx(_ratio_by_hand(texts, r.text), abs=1e-9)


def test_held_out_documents(spark, sf001):
    found = jobs.document_toxicity(spark, sf001).join(jobs.table(spark, sf001, "labels"), "doc_id").where("held_out and toxic is not null")
    right = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.85


def test_insults_are_told_from_ordinary_text(spark):
    rows = [(f"{INSULTS[k % 3]} number {k}" if k % 4 == 0 else f"{ORDINARY[k % 3]} number {k}", int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    rated = toxicity.append_ratio(docs, toxicity.learn_weights(docs.where("pmod(hash(text), 2) = 0")))
    scale = toxicity.fit_scale(rated)
    assert rated.where((scale.score(F.col("toxic_ratio")) >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_awkward_rows(spark, awkward, no_documents):
    marked = awkward.withColumn("toxic", F.when(F.col("doc_id") < 3, 1).when(F.col("doc_id") > 5, 0)).withColumn("toxic_RATIO", F.lit("x"))
    for labelled in (marked, marked.where("toxic = 1"), marked.where("toxic is null"), marked.limit(0)):
        rated = toxicity.append_ratio(marked, toxicity.learn_weights(labelled))
        scale = toxicity.fit_scale(rated.where(F.lit(labelled is marked)))
        scores = rated.select(scale.score(F.col("toxic_ratio"))).collect()
        assert len(scores) == awkward.count() and all(0 <= r[0] <= 1 for r in scores)
    assert toxicity.append_ratio(no_documents, toxicity.learn_weights(marked)).count() == 0
