"""Benchmark passages in training text, found with suffix arrays.

The training text is cut into shards (whole documents, a few MB).  Each shard
gets a suffix array over its words; every suffix of every benchmark item is
looked up in it by binary search, which gives all places where at least a
window of the item stands verbatim.  Neighbouring places are then joined to
the longest matches.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.llm.batches import append_columns, words_of

WINDOW = 13
#: Benchmark words that one pass over the text carries to every task; more items take more passes.
WORDS_PER_PASS = 4_000_000
MATCHES = "array<struct<item_id: bigint, item_start: bigint, doc_start: bigint, n_words: bigint>>"


class ItemSuffixes:
    """Every benchmark suffix that starts a window, as fixed-length keys."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        coded = [(key, np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], ">u4")) for key, words in items if words]
        self.shortest = min((min(len(w), window) for _, w in coded), default=window)
        by_size: dict[int, dict[bytes, list[tuple[int | None, int]]]] = {}
        for key, words in coded:
            size = min(len(words), window)
            for start in range(len(words) - size + 1):
                by_size.setdefault(size, {}).setdefault(words[start:start + size].tobytes(), []).append((key, start))
        self.by_size = {size: (np.array(list(keys), f"S{4 * size}"), list(keys.values())) for size, keys in by_size.items()}

    def suffix_array(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes of a shard and their keys.

        A suffix with an unknown word (0) among its first ``shortest`` words
        can't begin a match, so only the others are sorted.  Suffixes are
        compared by as many words as the longest window has.
        """
        unknown = np.concatenate([np.flatnonzero(shard == 0), [len(shard)]])
        at = np.flatnonzero(shard)
        at = at[unknown[np.searchsorted(unknown, at)] - at >= self.shortest]
        padded = np.concatenate([shard, np.zeros(self.window, ">u4")]).astype(">u4")
        keys = np.lib.stride_tricks.sliding_window_view(padded, self.window)[at].copy().view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        return at[order], keys[order]

    def find(self, shard: np.ndarray) -> list[tuple[int, int | None, int, int]]:
        """(place in the shard, item, place in the item, words) of every window."""
        at, keys = self.suffix_array(shard)
        found = []
        if not len(at):
            return found
        for size, (wanted, owners) in self.by_size.items():
            after = np.array([w.ljust(4 * size, b"\0") + b"\xff" * 4 * (self.window - size) for w in wanted.tolist()], keys.dtype)
            low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, after, "right")
            for k in np.flatnonzero(high > low):
                found += [(int(p), item, start, size) for p in at[low[k]:high[k]] for item, start in owners[k]]
        return found


def longest(found: list[tuple[int, int | None, int, int]]) -> list[tuple[int | None, int, int, int]]:
    """Join windows that continue each other: (item, place in item, place in document, words)."""
    runs: list[list] = []
    for place, item, start, size in sorted(found, key=lambda x: (x[1] is None, x[1] or 0, x[0] - x[2], x[0])):
        last = runs[-1] if runs else None
        if last and last[0] == item and last[2] - last[1] == place - start and place <= last[2] + last[3]:
            last[3] = max(last[3], place + size - last[2])
        else:
            runs.append([item, start, place, size])
    return [tuple(r) for r in runs]


def _passes(benchmark: DataFrame, item_id: str, text: str):
    block, size = [], 0
    for key, body in benchmark.select(F.col(item_id).cast("long"), text).toLocalIterator():
        words = words_of(body)
        block.append((key, words))
        size += len(words)
        if size >= WORDS_PER_PASS:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                           item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, its longest verbatim matches with benchmark items.

    Words are runs of letters and digits, A-Z lower-cased.  A match has at
    least ``window`` words; an item with fewer is matched whole.  Null, empty
    or word-free texts have no words and no matches, on either side; an empty
    benchmark matches nothing.  Repeated documents and items keep their own
    rows and ids; an item without id matches with a null ``item_id``.  Columns
    of ``docs`` named ``n_words`` or ``matches`` are replaced.

    Documents are never shuffled or split; a task holds one shard at a time.
    """
    context, done = docs.sparkSession.sparkContext, None
    for block in _passes(benchmark, item_id, item_text):
        shared = context.broadcast(ItemSuffixes(block, window))

        def start(shared=shared):
            suffixes = shared.value

            def compute(texts: pa.Array) -> list:
                words = [words_of(t) for t in texts.to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                first = np.concatenate([[0], np.cumsum(sizes + 1)])  # one unknown word parts the documents
                shard = np.zeros(first[-1], ">u4")
                for at, doc in zip(first, words):
                    shard[at:at + len(doc)] = np.fromiter(map(suffixes.ids.get, doc, repeat(0)), np.uint32, len(doc))
                found: list[list] = [[] for _ in words]
                for place, *rest in suffixes.find(shard):
                    doc = int(np.searchsorted(first, place, "right")) - 1
                    found[doc].append((place - int(first[doc]), *rest))
                names = ("item_id", "item_start", "doc_start", "n_words")
                return [sizes, [[dict(zip(names, m)) for m in longest(f)] for f in found]]

            return compute

        if done is None:
            done = append_columns(docs, text, f"n_words bigint, matches {MATCHES}", start)
        else:
            more = append_columns(done.withColumnRenamed("matches", "_before"), text, f"n_words bigint, matches {MATCHES}", start)
            done = more.withColumn("matches", F.concat("_before", "matches")).drop("_before")
    return done


def covered_words(matches: Column) -> Column:
    """Words of a document that lie in at least one of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_start.alias("start"), (m.doc_start + m.n_words).alias("end"))))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, nothing, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(a.end, s.start))).alias("n"),
        F.greatest(a.end, s.end).alias("end")), lambda a: a.n)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words come from benchmark items."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def benchmark_overlap(found: DataFrame) -> DataFrame:
    """The result of :func:`find_benchmark_matches` with ``n_hit``, ``item_ids`` and ``contaminated``."""
    return (found.withColumn("n_hit", covered_words(F.col("matches")))
            .withColumn("item_ids", F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id.cast("string")), F.isnotnull))))
            .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))))
