"""Licence phrases against looking at every word."""

from __future__ import annotations

import re

import pytest

from envpulse.llm import jobs, licenses


def _words(text):
    return re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_equal_brute_force(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = []
    for doc in jobs.table(spark, folder, "documents").collect():
        words = _words(doc.text)
        found = sorted((k, label) for phrase, label in licenses.PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
        ends = (found[0][0], found[-1][0]) if found else (None, None)
        want.append(str((doc.doc_id, len(words), len(found), *ends, ",".join(sorted({x[1] for x in found})))))
    assert sorted(want) == sorted(str(tuple(r)[:6]) for r in jobs.license_labels(spark, folder).collect())


def test_notices_equal_brute_force(spark):
    filler = " ".join(f"w{k}" for k in range(70))
    texts = [f"{filler[:cut]} {notice} {filler}" for cut in (0, 60, 200) for notice, _ in licenses.NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = {r.doc_id: r.labels.split(",") for r in licenses.find_licenses(docs).collect()}
    for k in range(len(texts)):
        assert licenses.NOTICES[k % len(licenses.NOTICES)][1] in labels[k]


def test_awkward_rows(spark, awkward, no_documents):
    rows = licenses.find_licenses(awkward, phrases=[("lazy dog", "dog")]).collect()
    assert len(rows) == awkward.count()
    by_id = {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id != 5}
    assert by_id[1] == (17, 1, 7, 7, "dog", "dog", 1.0) and by_id[2] == by_id[3] == by_id[4] == (0, 0, None, None, "", "", 0.0)
    assert by_id[6][:4] == (51000, 3000, 7, 50990) and by_id[None][1] == 1
    assert licenses.find_licenses(no_documents).count() == 0
