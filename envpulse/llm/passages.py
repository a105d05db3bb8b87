"""Near-duplicate passages across documents.

Every document becomes a sequence of hashed word shingles.  Two passages that
are similar enough have a run of equal shingles of a certain length somewhere.
A node of the Cartesian tree over the hashes is a compact window: all runs
inside it that hold its smallest hash share that signature.  So similar passages
always share a signature, and documents meet where they have one in common.

Each one is compared there with all earlier documents until its repeated text is
covered.  Text can only repeat where nearly all shingles stand in other
documents too, so no rows are made for the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.batches import saved, slices, words_of

SHINGLE_WORDS, MIN_WORDS, SIMILARITY = 5, 50, 0.8
BASE = 0x9E3779B97F4A7C15
#: A factor for each hash function.  One is enough, as similar passages always share a signature.
FACTORS = np.array([[BASE]], np.uint64)
#: Shingles are counted in 2 ** BITS cells, in parts of 2 ** PART_BITS.
BITS, PART_BITS = 28, 16
#: A signature is split over several tasks beyond so many documents, and beyond this share of all signatures.
HOT_ROWS, HOT_SHARE = 50_000, 1 / 1000
#: Wanted documents are marked in 2 ** CELL_BITS cells.
CELL_BITS = 26


def shingles(text: str | None) -> np.ndarray:
    """A hash for each run of ``SHINGLE_WORDS`` words."""
    words = words_of(text)
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    total = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0x100000001B3) + codes[k:k + len(total)]
        total ^= total >> np.uint64(29)
    return total


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def run_keys(hashed: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` shingles."""
    powers = np.full(len(hashed), BASE, np.uint64).cumprod(dtype=np.uint64)
    inverse = np.full(len(hashed), pow(BASE, -1, 2**64), np.uint64).cumprod(dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), (hashed * powers).cumsum(dtype=np.uint64)])
    return mixed((total[length:] - total[:-length]) * inverse[:len(hashed) - length + 1])


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` values in a row, along the last axis."""
    size = 1
    while size * 2 <= length:
        values, size = np.minimum(values[..., :-size], values[..., size:]), size * 2
    return np.minimum(values[..., :values.shape[-1] - (length - size)], values[..., length - size:])


def changes(length: int) -> int:
    """How many of ``length`` shingles may be missing in a similar passage."""
    return int(length * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9)


def lengths(least: int) -> list[int]:
    """Every similar passage of ``least`` shingles or more holds a similar one of one of these lengths.

    From twice ``least`` on, one half of it is similar; below that, it may be cut
    to the shortest length that allows as many changes.
    """
    return [n for n in range(least, 2 * least) if n == least or changes(n) > changes(n - 1)]


def equal_run(least: int) -> int:
    """The least number of equal shingles in a row in similar passages: a change takes four shingles or more."""
    return min(-(-(n - changes(n)) // (changes(n) // (SHINGLE_WORDS - 1) + 1)) for n in lengths(least))


class CompactWindows(NamedTuple):
    """Windows of all hash functions, one function after the other."""

    values: np.ndarray  #: hashes by function and place
    function: np.ndarray
    first: np.ndarray  #: runs of the least length start from here
    last: np.ndarray  #: to here
    signs: np.ndarray


def compact_windows(hashed: np.ndarray, least: int) -> CompactWindows:
    """The nodes of the Cartesian trees that hold ``least`` shingles or more.

    Such a node is the stretch along which the smallest hash of ``least``
    shingles stays the same.  A longer run holds several of them.
    """
    values = mixed(hashed * FACTORS)
    lows = sliding_min(values, least)
    opens = np.ones(lows.shape, bool)
    opens[:, 1:] = lows[:, 1:] != lows[:, :-1]
    function, first = np.nonzero(opens)
    last = first + np.diff(np.flatnonzero(opens), append=opens.size) - 1
    return CompactWindows(values, function, first, last, lows[opens])


class Signatures(NamedTuple):
    """What is known of all shingles, by cell."""

    repeated: np.ndarray  #: a bit for each cell that two documents or more fall in
    parts: dict[int, int]  #: number of tasks for the cells that need several


def cells_of(hashed: np.ndarray) -> np.ndarray:
    return (mixed(hashed * FACTORS[0]) >> np.uint64(64 - BITS)).astype(np.uint32)


def count_signatures(docs: DataFrame, least: int) -> Signatures:
    """Count the documents of each shingle, as any may be a signature.

    A shingle in a cell of one document stands nowhere else.  In very large
    tables most cells have several; then fewer rows are spared, with the same result.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.empty(0, np.uint32)]
                for text in part.column("text").to_pylist():
                    hashed = shingles(text)
                    if len(hashed) >= least:
                        found.append(np.unique(cells_of(hashed)))
                every = np.sort(np.concatenate(found))
                edges = np.searchsorted(every, np.arange(2**(BITS - PART_BITS) + 1, dtype=np.uint64) << np.uint64(PART_BITS))
                held, parts = every.astype(np.uint16), np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([held[edges[p]:edges[p + 1]].tobytes() for p in parts], pa.binary())],
                                                 names=["part", "cells"])

    def counted(part: int, held: list[bytes]) -> pa.RecordBatch:
        counts = np.bincount(np.frombuffer(b"".join(held), np.uint16), minlength=2**PART_BITS)
        hot = np.flatnonzero(counts > HOT_ROWS)
        columns = [[part], [int(counts.sum())], [np.packbits(counts > 1).tobytes()], [hot.tolist()], [counts[hot].tolist()]]
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "total", "bits", "hot", "sizes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, held in groupby(rows, lambda row: row[0]):
            yield counted(part, [cells for _, cells in held])

    bits, total, hot = np.zeros((2**(BITS - PART_BITS), 2**PART_BITS // 8), np.uint8), 0, {}
    by_part = docs.mapInArrow(cells, "part int, cells binary").repartition("part").sortWithinPartitions("part")
    for row in by_part.mapInArrow(count, "part int, total bigint, bits binary, hot array<bigint>, sizes array<bigint>").toLocalIterator():
        bits[row["part"]], total = np.frombuffer(row["bits"], np.uint8), total + row["total"]
        hot |= {(row["part"] << PART_BITS) + cell: size for cell, size in zip(row["hot"], row["sizes"])}
    signatures = total * 2 / (equal_run(least) + 1)  # of so many shingles, two are the smallest of a run
    limit = max(HOT_ROWS, signatures * HOT_SHARE)
    return Signatures(bits.ravel(), {cell: int(-(-size // limit)) for cell, size in hot.items() if size > limit})


def document_signatures(hashed: np.ndarray, least: int, repeated_cells: np.ndarray) -> tuple[np.ndarray, ...]:
    """(signature, its place, start, end, surroundings) of the text that other documents may have too.

    ``start`` and ``end`` bound the stretch of such text around the signature.
    The surroundings are short hashes of all shingles that a passage with the
    signature in one of the :func:`lengths` can hold, zero where nothing can repeat.
    """
    sizes, run = lengths(least), equal_run(least)
    cells = cells_of(hashed)
    repeated = repeated_cells[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1
    missing = np.concatenate([np.zeros(1, np.int64), np.cumsum(1 - repeated.astype(np.int64))])
    covered = np.zeros(len(hashed) + 1, np.int64)
    for size in sizes:
        starts = np.flatnonzero(missing[size:] - missing[:-size] <= changes(size)) if size <= len(hashed) else []
        if len(starts):
            covered[starts] += 1
            np.subtract.at(covered, starts + size, 1)
    inside = np.cumsum(covered) > 0
    if not inside.any():
        return (np.empty(0, np.int64),) * 5
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    found = compact_windows(hashed, run)
    # Where a window holds its smallest hash several times, the text repeats itself: take the first and the last place.
    runs = np.lib.stride_tricks.sliding_window_view(found.values[0], run)
    places = np.unique(np.concatenate([found.first + runs[found.first].argmin(axis=1), found.last + run - 1 - runs[found.last, ::-1].argmin(axis=1)]))
    places = places[inside[places]]
    stretch = np.searchsorted(edges, places, "right") - 1
    reach = sizes[-1] - 1
    short = np.zeros(len(hashed) + 2 * reach, np.uint16)
    short[reach:reach + len(hashed)] = np.where(inside[:-1], (hashed >> np.uint64(20)).astype(np.uint16) | 1, 0)
    around = np.lib.stride_tricks.sliding_window_view(short, 2 * reach + 1)[places]
    steps = np.arange(-reach, reach + 1) + places[:, None]
    around = np.where((steps >= edges[stretch][:, None]) & (steps < edges[stretch + 1][:, None]), around, 0).astype(np.uint16)
    return found.values[0][places].view(np.int64), places, edges[stretch], edges[stretch + 1], around


MEETING = "group bigint, part int, parts int, doc_id bigint, place int, start int, end int, around binary"


def _signature_rows(docs: DataFrame, least: int, signatures: Signatures) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(signatures)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, parts = known.value
        for batch in batches:
            for piece in slices(batch, "text"):
                rows: list[tuple] = []
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                    hashed = shingles(text)
                    if len(hashed) >= least:
                        *columns, around = document_signatures(hashed, least, repeated)
                        for (group, *places), near in zip(zip(*(c.tolist() for c in columns)), around):
                            size = parts.get((group & 2**64 - 1) >> 64 - BITS, 1)
                            rows.append((group, zlib.crc32(str(doc_id).encode()) % size, size, doc_id, *places, near.tobytes()))
                for k in range(0, len(rows), 10_000):
                    yield _batch(rows[k:k + 10_000], MEETING)

    return docs.mapInArrow(run, MEETING)


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in columns.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=list(names))


def similar_reach(ours: np.ndarray, theirs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """From where to where the surroundings of signatures, row by row, are similar; both the centre if they aren't."""
    width, sizes = ours.shape[1], lengths(least)
    centre, held = width // 2, np.zeros(ours.shape, bool)
    most = max(0, changes(sizes[-1]) - (SHINGLE_WORDS - 1))  # more words added would be too many changes
    for shift in range(-most, most + 1):
        low, high = max(0, -shift), width - max(0, shift)
        held[:, low:high] |= ours[:, low:high] == theirs[:, low + shift:high + shift]
    held &= ours != 0
    missing = np.zeros((len(ours), width + 1), np.int16)
    np.cumsum(~held, axis=1, dtype=np.int16, out=missing[:, 1:])
    first, last = np.full(len(ours), centre), np.full(len(ours), centre)
    for size in sizes:
        alike = missing[:, centre + 1:centre + size + 1] - missing[:, centre - size + 1:centre + 1] <= changes(size)
        found = alike.any(axis=1)
        first = np.where(found, np.minimum(first, centre - size + 1 + alike.argmax(axis=1)), first)
        last = np.where(found, np.maximum(last, centre + size - alike[:, ::-1].argmax(axis=1)), last)
    return first, last


def meetings(group: np.ndarray, doc_id: np.ndarray, around: np.ndarray, least: int) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """(row, row of an earlier document, from, to) of similar surroundings, and the rows whose text isn't covered by them.

    Rows are sorted by group and document.  Each one meets the earlier documents
    of its group in turn, until what can repeat is covered but for less than a shingle.
    """
    centre = around.shape[1] // 2
    opening = np.searchsorted(group, group)
    wanted_first = (around != 0).argmax(axis=1) + SHINGLE_WORDS
    wanted_last = around.shape[1] - (around != 0)[:, ::-1].argmax(axis=1) - SHINGLE_WORDS
    first, last = np.full(len(group), centre), np.full(len(group), centre)
    found, open_rows, step = [], np.arange(len(group)), 0
    while True:
        open_rows = open_rows[(first[open_rows] > wanted_first[open_rows]) | (last[open_rows] < wanted_last[open_rows])]
        asking = open_rows[opening[open_rows] + step < open_rows]
        asking = asking[doc_id[opening[asking] + step] < doc_id[asking]]
        if not len(asking):
            break
        other = opening[asking] + step
        low, high = similar_reach(around[asking], around[other], least)
        more = (low + SHINGLE_WORDS <= first[asking]) | (high - SHINGLE_WORDS >= last[asking])
        found.append((asking[more], other[more], low[more], high[more]))
        first[asking], last[asking] = np.minimum(first[asking], low), np.maximum(last[asking], high)
        open_rows, step = asking, step + 1
    settled = (first <= wanted_first) & (last >= wanted_last)
    return found, np.flatnonzero(~settled)


def _met(rows: DataFrame, least: int) -> DataFrame:
    """Ranges of two documents around a signature that they share; also, with ``around``, the rows of split signatures that are still open."""
    columns = "doc_id bigint, start int, end int, stretch int, source_id bigint, source_start int, source_end int, source_stretch int, group bigint, part int, parts int, place int, around binary"

    def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        group, part, parts, doc_id, place, start, end = (table.column(n).to_numpy() for n in table.column_names[:-1])
        texts = table.column("around").to_pylist()
        around = np.frombuffer(b"".join(texts), np.uint16).reshape(len(texts), -1)
        same = np.cumsum(np.concatenate([[False], (np.diff(group) != 0) | (np.diff(part) != 0)]))
        found, unsettled = meetings(same, doc_id, around, least)
        result, centre = [], around.shape[1] // 2
        for row, other, low, high in found:
            ranges = [x for r in (row, other) for x in (doc_id[r], np.maximum(start[r], place[r] + low - centre), np.minimum(end[r], place[r] + high - centre), start[r])]
            result += [(*values, None, None, None, None, None) for values in zip(*(x.tolist() for x in ranges))]
        for r in unsettled[parts[unsettled] > 1].tolist():
            result.append((int(doc_id[r]), int(start[r]), int(end[r]), None, None, None, None, None, int(group[r]), int(part[r]), int(parts[r]), int(place[r]), texts[r]))
        for k in range(0, len(result), 10_000):
            yield _batch(result[k:k + 10_000], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group, part = batch.column("group").to_numpy(), batch.column("part").to_numpy()
            # The last signature may go on in the next batch.
            cut = int(np.flatnonzero((group != group[-1]) | (part != part[-1])).max(initial=-1)) + 1
            if held and (group[0], part[0]) != (held[-1].column("group")[-1].as_py(), held[-1].column("part")[-1].as_py()):
                yield from compare(held)
                held = []
            if cut:
                yield from compare([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(held)

    return rows.repartition("group", "part").sortWithinPartitions("group", "part", "doc_id", "place").mapInArrow(run, columns)


def _candidates(rows: DataFrame, least: int, split: bool) -> DataFrame:
    """Ranges of two documents that have similar text around a signature.

    The documents of a split signature meet inside their part; those that are
    still open then meet the documents of all other parts.
    """
    met = _met(rows, least)
    if split:
        met = saved(met)
        others = met.where("around is not null").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("other != part").withColumn("part", F.col("other"))
        names = rows.columns
        met = met.union(_met(others.select(*names).union(rows.where("parts > 1")), least))
    return met.where("source_id is not null").groupBy("doc_id", "source_id", "stretch", "source_stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("source_start").alias("source_start"), F.max("source_end").alias("source_end")
    ).drop("stretch", "source_stretch")


def _only_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose id isn't in ``wanted``, so that their text isn't moved for a join."""
    cell = F.pmod("doc_id", F.lit(2**CELL_BITS)) + 1
    bits = np.zeros((2**CELL_BITS // 2**15, 2**12), np.uint8)
    for row in wanted.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).toLocalIterator():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("doc_id").to_numpy() & (2**CELL_BITS - 1)
            yield batch.filter(pa.array((held.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)))

    return docs.mapInArrow(run, docs.schema)


def best_place(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, float]:
    """Where ``theirs`` is most similar to all of ``ours``, and how similar.

    Shingles that stand once in ``theirs`` tell the place; in text that repeats
    itself, the first and the last places of its shingles are tried.
    """
    order = np.argsort(theirs, kind="stable")
    left, right = np.searchsorted(theirs[order], ours), np.searchsorted(theirs[order], ours, "right")
    here = np.flatnonzero(right > left)
    firsts, lasts = order[left[here]] - here, order[right[here] - 1] - here
    once = firsts[firsts == lasts]
    tried, wanted, best = set(), set(ours.tolist()), (0, 0.0)
    for offset in (np.median(once) if len(once) else firsts[0], firsts[0], lasts[-1], np.median(firsts), np.median(lasts)):
        there = max(0, int(offset))
        if there not in tried:
            tried.add(there)
            held = set(theirs[there:there + len(ours)].tolist())
            best = max(best, (there, len(wanted & held) / len(wanted | held)), key=lambda x: x[1])
            if best[1] >= SIMILARITY:
                break
    return best


def exact_passages(ours: np.ndarray, theirs: np.ndarray, least: int) -> Iterator[tuple[int, int, int, float]]:
    """The stretches of ``ours`` that stand in ``theirs`` shingle for shingle."""
    if min(len(ours), len(theirs)) < least:
        return
    mine, other = run_keys(ours.astype(np.uint64), least), run_keys(theirs.astype(np.uint64), least)
    order = np.argsort(other, kind="stable")
    at = order[np.minimum(np.searchsorted(other[order], mine), len(other) - 1)]
    equal = np.flatnonzero(other[at] == mine)
    if len(equal):
        for run in np.split(equal, np.flatnonzero((np.diff(equal) > 1) | (np.diff(at[equal]) != 1)) + 1):
            yield int(run[0]), int(run[-1] - run[0]) + least, int(at[run[0]]), 1.0


def common_passages(ours: np.ndarray, theirs: np.ndarray, least: int) -> list[tuple[int, int, int, float]]:
    """(start, length, start in ``theirs``, similarity) of the stretches of ``ours`` that ``theirs`` has too."""
    found, waiting, mixed_up = [], [np.flatnonzero(np.isin(ours, theirs))], False
    while waiting:
        run = waiting.pop()
        if not len(run) or run[-1] - run[0] + 1 < least:
            continue
        start, end = int(run[0]), int(run[-1]) + 1
        there, similarity = best_place(ours[start:end], theirs)
        if similarity >= SIMILARITY:
            found.append((start, end - start, there, similarity))
            continue
        mixed_up = True
        if len(run) > 1 and (gaps := np.diff(run)).max() > 1:  # too many changes: look on both sides of the widest one
            cut = int(gaps.argmax()) + 1
            waiting += [run[:cut], run[cut:]]
    if mixed_up:  # text from several places of ``theirs`` may stand side by side, without a gap to cut at
        found += [x for x in exact_passages(ours, theirs, least) if not any(f[0] <= x[0] and x[0] + x[1] <= f[0] + f[1] for f in found)]
    return found


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, n_words, source_id, source_start, similarity`` of passages that an earlier document has too.

    Places and lengths count words.  A passage has ``min_words`` or more, and
    its shingles of five words are similar to the source's by ``SIMILARITY`` or
    more.  A document is compared with all earlier ones that have an equal run of
    words, until its repeated text is covered.  Where two documents share many
    passages with changes, their common range is cut at its widest gaps, and a
    passage that is cut in two can go unreported.  What adds less than a shingle to a
    repeated passage of the document isn't reported again.  Null, empty and short texts have no
    passages; rows without id are left out; rows with one id are one document.
    """
    least = min_words - SHINGLE_WORDS + 1
    named = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null and text is not null")
    signatures = count_signatures(named, least)
    pairs = saved(_candidates(_signature_rows(named, least, signatures), least, bool(signatures.parts)))
    sides = pairs.select("doc_id", "start", "end").union(pairs.select("source_id", "source_start", "source_end")).distinct()
    wanted = sides.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for key, body, ranges in zip(*(part.column(n).to_pylist() for n in ("doc_id", "text", "ranges"))):
                    hashed = (mixed(shingles(body)) >> np.uint64(32)).astype(np.uint32)  # half a hash tells two passages apart
                    rows += [(key, r["start"], r["end"], hashed[r["start"]:r["end"]].tobytes()) for r in ranges]
                for k in range(0, len(rows), 2000):
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k:k + 2000]), kinds)], names=["id", "from", "to", "hashes"])

    held = saved(_only_wanted(named, sides.select("doc_id")).join(wanted, "doc_id").select("doc_id", "text", "ranges").mapInArrow(cut, "id bigint, `from` int, `to` int, hashes binary"))
    mine = held.select(F.col("id").alias("doc_id"), F.col("from").alias("start"), F.col("to").alias("end"), F.col("hashes").alias("ours"))
    other = held.select(F.col("id").alias("source_id"), F.col("from").alias("source_start"), F.col("to").alias("source_end"), F.col("hashes").alias("theirs"))
    joined = pairs.join(mine, ["doc_id", "start", "end"]).join(other, ["source_id", "source_start", "source_end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_words": pa.int64(), "source_id": pa.int64(), "source_start": pa.int64(), "similarity": pa.float64()}
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                for at, size, there, similarity in common_passages(np.frombuffer(r["ours"], np.uint32), np.frombuffer(r["theirs"], np.uint32), least):
                    rows.append((r["doc_id"], r["start"] + at, size + SHINGLE_WORDS - 1, r["source_id"], r["source_start"] + there, similarity))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    found = joined.mapInArrow(compare, "doc_id bigint, start bigint, n_words bigint, source_id bigint, source_start bigint, similarity double")
    end = F.col("start") + F.col("n_words")
    longer = Window.partitionBy("doc_id").orderBy("start", end.desc(), "source_id", "source_start").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max(end).over(longer)).where(F.col("reached").isNull() | (F.col("reached") + SHINGLE_WORDS <= end)).drop("reached")
