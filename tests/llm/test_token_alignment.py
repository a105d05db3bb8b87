"""Token alignment against a plain walk over every pair of tokens."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from envpulse.llm import jobs, token_alignment


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain(files):
    """Text to the (id, start, end) of each token of both sides, or None if they don't spell it."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True

    def ends(ids, spelled):
        at, found = 0, []
        for i, s in zip(ids, spelled):
            found.append((i, at, at := at + len(s)))
        return found

    def align(text):
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [token_alignment.byte_level(a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        whole = (" " + text).encode()
        return (ends(a_ids, a_bytes), ends(b_ids, b_bytes)) if b"".join(a_bytes) == whole == b"".join(b_bytes) else None

    return align


def _expected(texts, plain):
    found = [(plain(t) if t else None) or ([], []) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in found]
    counts = Counter(pair for doc in links for pair in doc)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for (a, b), doc in zip(found, links):
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in (a, b)))
            start = end
        rows.append((len(a), len(b), len(groups), len(doc), sum(counts[p] == most[p[1]] for p in doc), sum(counts[p] for p in doc), ";".join(groups)))
    return rows


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
PARTS = ["a", "the", "B", "\xe9", "\u0130", "\xdf", " ", " ", "  ", "\n", "\r", "\t", "\xa0", "\u3000", ".", ",", "'s", "1", "23",
         "<s>", "\u65e5\u672c", "\u0301", "\U0001f600", "\x1c", "\x85", "_", "-", "\u200d", "<|endoftext|>", "fi", "\ufb01", "\x00",
         "\u200b", "Gr\xfc\xdfe", "id\xe9e", "<0x0A>"]


@pytest.mark.parametrize("pairs_per_pass", [8_000_000, 900])
def test_odd_texts(spark, files, plain, monkeypatch, pairs_per_pass):
    """Made-up strings of letters, marks, unusual white space and names of special tokens."""
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", pairs_per_pass)
    monkeypatch.setattr(token_alignment, "WORDS_KEPT", 500)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(2500)] + [None, "", " ", "▁ low line", "same text", "same text"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = token_alignment.align_tokens(docs, *files).orderBy("doc_id").select(*COLUMNS).collect()
    assert [tuple(r) for r in found] == _expected(texts, plain)


def test_documents(spark, odd, plain):
    docs = jobs.table(spark, odd, "documents").where("length(text) < 2500 or text is null").orderBy("doc_id")
    rows = docs.select("doc_id", "text").collect()
    from envpulse.llm.jobs import tokenizer_file

    found = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert [tuple(r) for r in found.orderBy("doc_id").select(*COLUMNS).collect()] == _expected([r.text for r in rows], plain)


def test_awkward_rows(spark, files, awkward, no_documents):
    found = token_alignment.align_tokens(awkward.withColumn("Groups", awkward.lang), *files)
    assert found.count() == awkward.count() and "Groups" not in found.columns
    assert found.where("text is null or text = ''").select("n_a", "groups").distinct().collect() == [(0, "")]
    assert token_alignment.align_tokens(no_documents, *files).count() == 0
