"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at a small Hamming distance are found with a binary trie joined
with itself: pairs of nodes are followed downwards together, the bits in which
they differ are counted, and a pair is left as soon as it has too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.llm.batches import LOWER, append_columns, saved
from envpulse.llm.components import connected_components, local_roots

SHINGLE_WORDS, MAX_BITS = 4, 4
#: The trie is walked from the start of each of these parts of a fingerprint.
#: From one of them on, the differing bits of a linked pair come no faster than evenly.
PARTS, PART_BITS = 4, 16
#: Fingerprints under one subtree that a task gets, on average, and node pairs that it follows at once.
SUBTREE, FRONTIER = 4096, 500_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of all word shingles; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - size + 1)
    last = ends[-n:].tolist()
    total = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 14):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[k:min(k + (1 << 14), n)].tolist(), last[k:k + (1 << 14)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def trie_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` (sorted, distinct, unsigned) of fingerprints that differ in ``max_bits`` or fewer bits.

    A node is a range of a sorted array whose fingerprints share their first
    bits.  With ``a is b``, each pair comes once.
    """
    same = a is b
    whole = np.array([[0], [len(a)], [0], [len(b)], [0]])
    stack = [(0, whole)]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        left, right = nodes[0, single], nodes[2, single]
        near = (np.bitwise_count(a[left] ^ b[right]) <= max_bits) & ~((left == right) & same)
        if near.any():
            yield left[near], right[near]
        a0, a1, b0, b1, off = nodes[:, ~single]
        if not len(a0):
            continue
        shift = np.uint64(63 - depth)
        ones_a = np.concatenate([[0], np.cumsum((a >> shift & np.uint64(1)).astype(np.int64))])
        ones_b = ones_a if same else np.concatenate([[0], np.cumsum((b >> shift & np.uint64(1)).astype(np.int64))])
        am, bm = a1 - (ones_a[a1] - ones_a[a0]), b1 - (ones_b[b1] - ones_b[b0])
        mirrored = same & (a0 == b0)
        below = np.concatenate([
            [a0, am, b0, bm, off], [am, a1, bm, b1, off], [a0, am, bm, b1, off + 1],
            np.array([am, a1, b0, bm, off + 1])[:, ~mirrored]], axis=1)
        budget = (depth // PART_BITS + 1) * max_bits // PARTS
        keep = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= budget)
        keep &= ~(same & (below[0] == below[2]) & (below[1] - below[0] == 1))
        if keep.any():
            stack.append((depth + 1, below[:, keep]))


def _subtree_links(part: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that hold together what is linked in one pair of subtrees."""
    values = np.sort(part["fp"].to_numpy().astype(np.uint64))
    low, high = part["low"].iloc[0], part["high"].iloc[0]
    bits = int(part["bits"].iloc[0])
    turn = np.uint64(part["turn"].iloc[0] * PART_BITS)
    top = values >> np.uint64(64 - bits) if bits else np.zeros(len(values), np.uint64)
    if low == high:
        first, second, shift = values, values, 0
    else:
        first, second = values[top == low], values[top == high]
        shift = len(first)
    root = np.arange(len(values))
    order = values if low == high else np.concatenate([first, second])
    for left, right in trie_links(first, second, max_bits):
        grown = local_roots(len(values), np.concatenate([np.arange(len(values)), left]), np.concatenate([root, right + shift]))
        root = grown
    tied = np.flatnonzero(root != np.arange(len(values)))
    back = (lambda x: x >> turn | x << np.uint64(64) - turn) if turn else (lambda x: x)
    return pd.DataFrame({"a": back(order[tied]).astype(np.int64), "b": back(order[root[tied]]).astype(np.int64)})


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, root`` for each fingerprint of ``distinct`` (``fp``: long) that has a near one.

    The first bits of a fingerprint choose its subtree.  Subtrees meet in
    pairs whose own bits are within the budget, so each fingerprint goes to a
    few tasks, and a task returns no more links than it has fingerprints.
    """
    bits = min(PART_BITS, max(0, int(np.log2(max(1, distinct.count() / SUBTREE)))))
    masks = [sum(1 << i for i in c) for n in range(max_bits // PARTS + 1) for c in combinations(range(bits), n)]
    turned = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("turn"), (F.shiftleft("fp", k * PART_BITS).bitwiseOR(F.shiftrightunsigned("fp", 64 - k * PART_BITS)) if k else F.col("fp")).alias("fp"))
        for k in range(PARTS)])).alias("x")).select("x.*")
    own = F.shiftrightunsigned("fp", 64 - bits) if bits else F.lit(0).cast("long")
    met = (turned.withColumn("own", own).withColumn("other", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
           .withColumn("other", F.col("own").bitwiseXOR(F.col("other")))
           .select("turn", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp", F.lit(bits).alias("bits")))
    links = met.groupBy("turn", "low", "high").applyInPandas(lambda part: _subtree_links(part, max_bits), "a bigint, b bigint")
    return connected_components(links)


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without its text, with ``fingerprint``, ``component`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` or
    fewer of 64 bits; ``component`` names the group (a fingerprint, never null)
    and ``component_id`` is its smallest document id (null if it has none).
    Fewer words than a shingle are one shingle; null, empty and blank texts
    have fingerprint zero, and are linked like any other.  Repeated rows stay,
    in one component.  Columns with these names are replaced; those named ``fp``,
    ``node`` or ``root`` are left out.

    Copies meet in one fingerprint before any are compared, and only
    fingerprints, never texts, are shuffled.
    """
    def start():
        return lambda texts: [[f - (f >> 63 << 64) for f in (fingerprint(t, shingle_words) for t in texts.to_pylist())]]

    taken = {"component", "component_id", "fp", "node", "root"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in taken])
    marked = saved(append_columns(docs, text, "fingerprint bigint", start).drop(text).withColumnRenamed("fingerprint", "fp"))
    distinct = marked.groupBy("fp").agg(F.min(F.col(doc_id)).alias("first"))
    roots = link_fingerprints(distinct.select("fp"), max_bits)
    named = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(lowest, "root").select("fp", "component_id", "root")
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return marked.join(groups, "fp").select(*[F.col(f"`{c}`") for c in marked.columns if c != "fp"], hexed("fp").alias("fingerprint"), "component_id", hexed("root").alias("component"))
