"""Benchmark matches against looking for every window everywhere."""

from __future__ import annotations

import hashlib
import re

import pytest

from envpulse.llm import decontamination, jobs


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contamination_equals_brute_force(spark, folder, request):
    folder = request.getfixturevalue(folder)
    windows = {}
    for item in jobs.table(spark, folder, "benchmark").collect():
        words = _words(item.text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[k:k + size]), set()).add(item.item_id)
    sizes = {len(w) for w in windows}
    want = []
    for doc in jobs.table(spark, folder, "documents").collect():
        words, hit, items = _words(doc.text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        items = sorted(str(x) for x in items if x is not None)
        want.append((str(doc.doc_id), len(words), len(hit), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)))
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert sorted((str(r.doc_id), *r[1:6]) for r in rows) == sorted(want)
    assert any(x[5] for x in want)


def test_longest_matches_and_awkward_rows(spark, awkward, no_documents, monkeypatch):
    item = "A quick brown fox jumps over the lazy dog, while seven grey herons watch from the river"
    items = spark.createDataFrame([(9, item), (9, item), (8, "Other TEXT"), (7, None), (None, "!"), (6, "12 34 56")], "item_id bigint, text string")
    want = {1: [(9, 1, 1, 15)], 2: [], 3: [], 4: [], 5: [], 7: []}
    for limit in (decontamination.WORDS_PER_PASS, 3):  # in one pass over the documents, and in several
        monkeypatch.setattr(decontamination, "WORDS_PER_PASS", limit)
        found = decontamination.find_benchmark_matches(awkward, items)
        assert found.columns == ["doc_id", "text", "lang", "n_words", "matches"]
        rows = found.collect()
        assert len(rows) == awkward.count()
        for r in rows:
            if r.doc_id in want and r.text != "other text":
                assert sorted({tuple(m) for m in r.matches}) == want[r.doc_id]
        assert [tuple(m) for r in rows if r.text == "other text" for m in r.matches] == [(8, 0, 0, 2)]
        assert decontamination.find_benchmark_matches(no_documents, items).count() == 0
    assert decontamination.find_benchmark_matches(awkward, items.limit(0)).where("size(matches) > 0").count() == 0
