"""Passages planted in random text."""

from __future__ import annotations

import numpy as np

from envpulse.llm import passages


def test_planted_passages(spark):
    rng = np.random.default_rng(3)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    common, longer = text(55), text(200)
    changed = [w if k % 60 != 30 else "other" for k, w in enumerate(longer)]
    docs = [text(300) for _ in range(30)]
    docs += [text(40 + k) + common + text(90) for k in range(25)] + [longer + text(20), text(100) + changed]
    frame = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id bigint, text string")
    rows = passages.repeated_passages(frame).collect()
    assert {r.doc_id for r in rows} == {*range(31, 55), 56}
    for r in rows:
        if r.doc_id < 55:
            length = 55  # and the words after it that are equal by chance
            while docs[r.doc_id][10 + r.doc_id + length] == docs[r.source_id][10 + r.source_id + length]:
                length += 1
            assert (r.start, r.n_words, r.source_start) == (10 + r.doc_id, length, 10 + r.source_id)
        else:
            assert (r.source_id, r.start, r.n_words) == (55, 100, 200) and r.similarity >= 0.8


def test_common_phrase_hides_no_passage(spark):
    rng = np.random.default_rng(5)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    docs = []
    for k in range(40):
        phrase, before, after = text(40), text(10), text(10)
        holds = [phrase, before + phrase + after, phrase, before + phrase + after]
        docs += [(100 * k + n, " ".join(text(70) + held + text(70))) for n, held in enumerate(holds)]
    rows = passages.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.source_id, r.start, r.n_words) for r in rows} == {(100 * k + 3, 100 * k + 1, 70, 60) for k in range(40)}


def test_passage_quoted_before_in_its_document(spark):
    rng = np.random.default_rng(6)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    docs = []
    for k in range(40):
        passage = text(55)
        docs += [(2 * k, " ".join(text(60) + passage + text(60))), (2 * k + 1, " ".join(text(60) + passage[10:45] + text(60) + passage + text(9)))]
    docs += [(k, "over and over " * 40) for k in (100, 101)]
    rows = passages.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in rows if r.start == 155} == {(2 * k + 1, 2 * k) for k in range(40)}
    assert 101 in {r.doc_id for r in rows}


def test_every_short_passage_with_a_change_is_found(spark):
    rng = np.random.default_rng(7)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    docs = []
    for k in range(500):
        passage = text(52)
        changed = [w if n != 5 + k % 42 else "other" for n, w in enumerate(passage)]
        docs += [(2 * k, " ".join(text(60) + passage + text(60))), (2 * k + 1, " ".join(text(80) + changed + text(9)))]
    rows = passages.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in rows} == {(2 * k + 1, 2 * k) for k in range(500)}


def test_parts_elsewhere_hide_no_passage_with_a_change(spark):
    """Many documents hold both parts of a passage, but apart, before and after the one that holds it whole."""
    rng = np.random.default_rng(9)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    docs = []
    for k in range(40):
        passage = text(60)
        apart = lambda: text(30) + passage[:30] + text(30) + passage[30:] + text(30)
        changed = passage[:30] + [["other"], [], ["one", "more", passage[30]]][k % 3] + passage[31:]
        held = [apart(), apart(), text(50) + passage + text(50), apart(), apart(), text(70) + changed + text(20)]
        docs += [(10 * k + n, " ".join(words)) for n, words in enumerate(held)]
    rows = passages.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in rows} == {(10 * k + 5, 10 * k + 2) for k in range(40)}


def test_open_documents_meet_all_parts_of_a_split_signature(spark, monkeypatch):
    rng = np.random.default_rng(10)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    common = text(60)
    passage = [text(20) + common[:40] + text(20) for _ in range(30)]
    frame = spark.createDataFrame([(k, " ".join(text(60) + passage[k % 30] + text(60))) for k in range(60)], "doc_id bigint, text string")
    monkeypatch.setattr(passages, "HOT_ROWS", 6)
    assert max(passages.count_signatures(frame, 46).parts.values()) == 10
    assert {(r.doc_id, r.source_id) for r in passages.repeated_passages(frame).collect()} == {(k + 30, k) for k in range(30)}


def test_windows_are_the_stretches_of_equal_smallest_hashes():
    rng = np.random.default_rng(1)
    for size in (46, 47, 60, 300):
        hashed = rng.integers(0, 40 if size == 60 else 2**63, size).astype(np.uint64)
        found = passages.compact_windows(hashed, 46)
        for k, values in enumerate(found.values):
            smallest = [int(values[i:i + 46].min()) for i in range(size - 45)]
            mine = [(first, last) for f, first, last in zip(found.function, found.first, found.last) if f == k]
            assert [i for first, last in mine for i in range(first, last + 1)] == list(range(size - 45))
            assert all(len(set(smallest[first:last + 1])) == 1 for first, last in mine)
            assert all(smallest[a[1]] != smallest[b[0]] for a, b in zip(mine, mine[1:]))


def test_exact_repeat_beside_text_from_elsewhere():
    theirs = np.arange(1000, dtype=np.uint32)
    ours = np.concatenate([theirs[700:730], theirs[100:150], theirs[400:430]])
    assert passages.common_passages(ours, theirs, 46) == [(30, 50, 100, 1.0)]


def test_exact_repeats_equal_brute_force(spark):
    """Few words, so that texts repeat themselves and each other in many ways."""
    rng = np.random.default_rng(8)
    texts: list[list[str]] = []
    for k in range(300):
        words = [f"w{n}" for n in rng.integers(0, 3000, int(rng.integers(20, 150)))]
        if k % 3 == 0 and texts:
            source = texts[int(rng.integers(0, len(texts)))]
            at, size = int(rng.integers(0, len(source))), int(rng.integers(40, 90))
            words[10:10] = source[at:at + size]
        if k % 10 == 0:
            words += [f"again{n % (1 + k // 10)}" for n in range(int(rng.integers(40, 80)))]
        if k % 10 == 1 and k > 10:
            words += texts[-1][-60:]
        texts.append(words)
    seen, expected = set(), set()
    for k, words in enumerate(texts):
        runs = {tuple(words[i:i + 50]) for i in range(len(words) - 49)}
        if runs & seen:
            expected.add(k)
        seen |= runs
    rows = passages.repeated_passages(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id bigint, text string")).collect()
    assert len(expected) > 30 and expected <= {r.doc_id for r in rows}
    for r in rows:
        ours, theirs = ({tuple(texts[d][i:i + 5]) for i in range(s, s + r.n_words - 4)} for d, s in ((r.doc_id, r.start), (r.source_id, r.source_start)))
        assert r.source_id < r.doc_id and len(ours & theirs) / len(ours | theirs) >= 0.8


def test_frequent_signatures_are_split(spark, monkeypatch):
    text = lambda name: [f"{name}w{k}" for k in range(60)]
    frame = spark.createDataFrame([(k, " ".join(text(f"before{k}") + text("common") + text(f"after{k}"))) for k in range(200)], "doc_id bigint, text string")
    monkeypatch.setattr(passages, "HOT_ROWS", 20)
    assert max(passages.count_signatures(frame, 46).parts.values()) == 10
    assert {(r.doc_id, r.n_words) for r in passages.repeated_passages(frame).collect()} == {(k, 60) for k in range(1, 200)}


def test_awkward_rows(spark, awkward, no_documents):
    twice = awkward.where("doc_id = 6").withColumn("doc_id", awkward.doc_id + 10)
    found = passages.repeated_passages(awkward.union(twice))
    assert found.where("doc_id not in (16)").count() == 0
    assert passages.repeated_passages(no_documents).count() == 0
