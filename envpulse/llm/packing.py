"""Packing documents into training sequences with minimum bin slack.

Documents become token ids; full windows are cut off first.  The multiset of
remaining lengths is then packed: each window is seeded with the longest
remainder, and a subset-sum search over the others, with the reachable sums
held as the bits of one integer, picks those that fill it closest to capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from envpulse.llm.batches import slices
from envpulse.llm.token_encoding import word_encoder

CAPACITY = 4096
#: Tokens that a task packs together; more leave less slack and take more memory.
SHARD_TOKENS = 4_000_000

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length sum up closest to ``room``, without passing it.

    ``counts``: the available lengths, longest first.  The sums reachable with
    each length are kept, so that the counts can be traced back.
    """
    reachable, inside = 1, (1 << room + 1) - 1
    steps = []
    for length, available in counts.items():
        if length > room:
            continue
        steps.append((length, available, reachable))
        left, step = min(available, room // length), 1
        while left:  # 1, 2, 4, ... copies give every count up to the available one
            take = min(step, left)
            reachable |= reachable << take * length & inside
            left, step = left - take, step * 2
        if reachable >> room & 1:
            break
    total, picked = reachable.bit_length() - 1, {}
    for length, available, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            picked[length] = n
    return picked


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold ``sizes`` whole.

    Only documents longer than the capacity are cut, and the few that close a
    gap which no set of whole remainders fills.  What is left for a last,
    short sequence is cut at powers of two, which need no padding.
    """
    sequences, waiting = [], defaultdict(list)
    for doc, size in enumerate(sizes):
        full = size // capacity * capacity
        sequences += [[(doc, start, capacity)] for start in range(0, full, capacity)]
        if size > full:
            waiting[size - full].append((doc, full))
    counts = {length: len(waiting[length]) for length in sorted(waiting, reverse=True)}
    left = sum(length * n for length, n in counts.items())

    def take(length: int) -> tuple[int, int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return (*waiting[length].pop(), length)

    while left >= capacity:
        seed = take(next(iter(counts)))
        pieces = [seed]
        for length, n in fill(counts, capacity - seed[2]).items():
            pieces += [take(length) for _ in range(n)]
        slack = capacity - sum(p[2] for p in pieces)
        while slack:
            doc, start, length = take(next(iter(counts)))
            cut = min(slack, length)
            pieces.append((doc, start, cut))
            slack -= cut
            if length > cut:
                waiting[length - cut].append((doc, start + cut))
                counts[length - cut] = counts.get(length - cut, 0) + 1
                counts = dict(sorted(counts.items(), reverse=True))
        sequences.append(pieces)
        left -= capacity
    rest = [take(next(iter(counts))) for _ in range(sum(counts.values()))]
    while left:
        room, pieces = 1 << left.bit_length() - 1, []
        left -= room
        while room:
            doc, start, length = rest.pop()
            pieces.append((doc, start, min(room, length)))
            if length > room:
                rest.append((doc, start + room, length - room))
            room -= pieces[-1][2]
        sequences.append(pieces)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   end_id: int = 2, keeps_spaces: bool = False) -> DataFrame:
    """Pieces of documents with the sequence and the offset at which they stand.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``;
    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    are their end id alone.  Repeated rows are packed as often as they come;
    null ids stay null; other columns are ignored; no documents, no pieces.

    Each task packs its own documents, about ``SHARD_TOKENS`` at once, so
    nothing is shuffled.  Only the end of a shard can have short sequences.
    """
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_spaces)
        next_id = TaskContext.get().partitionId() << 40
        keys: list = []
        flats: list[np.ndarray] = []
        sizes: list[int] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            flat = np.concatenate(flats)
            first = np.concatenate([[0], np.cumsum(sizes)])
            rows: list[tuple] = []
            for pieces in pack(sizes, capacity):
                offset = 0
                for doc, start, length in pieces:
                    at = int(first[doc]) + start
                    rows.append((keys[doc], start, length, flat[at:at + length].tobytes(), sizes[doc], next_id, offset))
                    offset += length
                next_id += 1
            for k in range(0, len(rows), 5000):
                columns = zip(*rows[k:k + 5000])
                fields = [f.split() for f in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if kind == "binary" else pa.int64()) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields])

        for batch in batches:
            for part in slices(batch, "text"):
                flat, added = encoder.encode(part.column("text"), end_id)
                keys += part.column("doc_id").to_pylist()
                flats.append(flat)
                sizes += added.tolist()
                if sum(map(len, flats)) >= SHARD_TOKENS:
                    yield from packed()
                    keys, flats, sizes = [], [], []
        if sizes:
            yield from packed()

    return source.mapInArrow(run, PIECES)
