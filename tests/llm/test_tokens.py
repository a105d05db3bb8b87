"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from envpulse.config import new_work_dir
from envpulse.llm import jobs, packing, token_files
from envpulse.llm.token_encoding import WordEncoder


def _ids(tokenizers, name, text):
    from tokenizers import Tokenizer

    _ids.cache = getattr(_ids, "cache", {})
    if name not in _ids.cache:
        _ids.cache[name] = Tokenizer.from_file(f"{tokenizers}/{name}")
    return [*_ids.cache[name].encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_hold_every_document_in_order(spark, sf001, tokenizers):
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf001, "documents").collect()}
    start = 0
    for row in sorted(jobs.token_table(spark, sf001).collect()):
        ids = np.array(_ids(tokenizers, "byte_bpe_50k.json", texts[row.doc_id]), "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_files_of_awkward_rows(spark, awkward, no_documents, tokenizers):
    path = new_work_dir(spark, "tokens-test")
    token_files.write_tokens(awkward, path, f"{tokenizers}/byte_bpe_50k.json", files=3)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 5, 6, 7]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    texts = awkward.select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.ids) for r in rows) == sorted((r.doc_id or 0, _ids(tokenizers, "byte_bpe_50k.json", r.text)) for r in texts)
    empty = new_work_dir(spark, "tokens-test")
    token_files.write_tokens(no_documents, empty, f"{tokenizers}/byte_bpe_50k.json", files=3)
    assert token_files.read_tokens(spark, empty).count() == 0


def _check_packing(rows, texts, tokenizers):
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        whole[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(bytes)
    for doc_id, text in texts:
        want[doc_id] += np.array(_ids(tokenizers, "word_bpe_49k.json", text), "<u4").tobytes()
    for doc_id, pieces in whole.items():
        assert sorted(b"".join(x[1] for x in sorted(pieces))) == sorted(want[doc_id])
    assert sum(r.length for r in rows) * 4 == sum(map(len, want.values()))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_packing(spark, sf001, awkward, no_documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    for docs in (jobs.table(spark, sf001, "documents"), awkward):
        texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        _check_packing(packing.pack_documents(docs, path).collect(), texts, tokenizers)
    assert packing.pack_documents(no_documents, path).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_fill_finds_the_best_sum(seed):
    rng = np.random.default_rng(seed)
    counts = {int(k): int(rng.integers(1, 4)) for k in sorted(rng.choice(np.arange(5, 90), 6, replace=False), reverse=True)}
    best = {0}
    for length, n in counts.items():
        best = {s + length * k for s in best for k in range(n + 1) if s + length * k <= 200}
    picked = packing.fill(counts, 200)
    assert sum(k * n for k, n in picked.items()) == max(best)
    assert all(n <= counts[k] for k, n in picked.items())


PARTS = ["a", "the", "GAZI", *map(chr, (0x130, 0x131, 0xDF, 0xE9, 0x301, 0x307, 0x327, 0xA0, 0x85, 0x2003, 0x3000, 0x200B, 0x1C, 0xB, 0x65E5, 0x1F600)),
         " ", " ", " ", "  ", "\n", "\t", "\r", ".", ",", "!?", ":", "'s", "12", "$", "_", "-"]


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_made_up_strings_have_the_tokenizers_ids(tokenizers, name, keeps_spaces):
    """Turkish capitals, combining marks and unusual white space in any order."""
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(PARTS, rng.integers(1, 10))) for _ in range(40_000)]
    flat, sizes = WordEncoder(f"{tokenizers}/{name}", keeps_spaces).encode(pa.array(texts), 2)
    wrong = [t for t, ids in zip(texts, np.split(flat, np.cumsum(sizes)[:-1])) if ids.tolist() != _ids(tokenizers, name, t)]
    assert not wrong
