"""SimHash groups against comparing all fingerprints."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from envpulse.llm import jobs, simhash
from envpulse.llm.components import connected_components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = [(r.doc_id, _fingerprint(r.text)) for r in jobs.table(spark, folder, "documents").collect()]
    distinct = np.array(sorted({f for _, f in docs}), np.uint64)
    links = [(int(a), int(b)) for a in distinct for b in distinct[np.bitwise_count(distinct ^ a) <= 4]]
    root = _groups([int(x) for x in distinct], links)
    lowest = {}
    for doc_id, f in docs:
        if doc_id is not None:
            lowest[root[f]] = min(doc_id, lowest.get(root[f], doc_id))
    want = sorted((str(d), f"{f:016x}", str(lowest.get(root[f]))) for d, f in docs)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in jobs.simhash_groups(spark, folder).collect()) == want


@pytest.mark.parametrize("max_bits", [0, 3, 4, 7])
def test_trie_finds_every_near_pair(max_bits):
    rng = np.random.default_rng(max_bits)
    seeds = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = [seeds]
    for _ in range(8):
        near.append(near[-1] ^ np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    values = np.unique(np.concatenate(near))
    found = set()
    for turn in range(simhash.PARTS):
        turned = values << np.uint64(16 * turn) | values >> np.uint64(64 - 16 * turn) if turn else values
        order = np.argsort(turned)
        ordered = turned[order]
        for left, right in simhash.trie_links(ordered, ordered, max_bits):
            found |= {(min(a, b), max(a, b)) for a, b in zip(order[left].tolist(), order[right].tolist())}
    assert found == {(a, b) for a in range(len(values)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= max_bits).tolist() if a < b}


def test_subtrees_meet(spark, monkeypatch):
    """Many small subtrees give the groups that one large one gives."""
    rng = np.random.default_rng(5)
    base = rng.integers(-(1 << 62), 1 << 62, 400)
    values = np.unique(np.concatenate([base, base ^ 5, base ^ (1 << 61) ^ (1 << 40), base ^ (7 << 30) ^ 5]))
    frame = spark.createDataFrame([(int(v),) for v in values], "fp bigint")
    whole = sorted(map(tuple, simhash.link_fingerprints(frame).collect()))
    monkeypatch.setattr(simhash, "SUBTREE", 20)
    assert sorted(map(tuple, simhash.link_fingerprints(frame).collect())) == whole


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (-5, 139)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([-5, *range(100, 140)], -5)}


def test_awkward_rows(spark, awkward, no_documents):
    rows = simhash.near_duplicates(awkward).select("doc_id", "fingerprint", "component_id").collect()
    assert len(rows) == awkward.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {2}
    assert {r.component_id for r in rows if r.doc_id == 1} == {1}
    assert simhash.near_duplicates(no_documents).count() == 0
