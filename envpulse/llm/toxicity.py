"""Toxicity by two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of the bytes inside words: how likely is a byte after
the bytes before it?  What a model has rarely or never seen it takes from counts
that both share, gathered from all documents, labelled or not: in how many
different surroundings a sequence stands.  A text's toxicity is the difference
of the two log-likelihoods for each letter.

As the shared part cancels out where neither model knows more, that difference
is a sum of weights over the short byte sequences of a text, and the models are
one table of such weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.batches import WORDS, append_columns, saved, slices

#: Bytes of a sequence: the last one is foretold from the others.
SEQUENCE = 4
DISCOUNT = 0.75
#: So many letters without any leaning are added to each text, since a short one tells little.
NEUTRAL_LETTERS = 100
#: Rows of the table that one pass over the text carries to every task; a larger table takes more passes.
ROWS_PER_PASS = 8_000_000
#: Ratios are told apart in such steps when the limit is set; a score changes most within ``SPREAD`` of the limit.
STEP, SPREAD = 0.0005, 0.01
#: Text that a task counts at once.
COUNTED_BYTES = 16 << 20

#: As in WORDS, and every digit to 0.
LETTERS = np.frombuffer(bytes(48 if 48 <= b <= 57 else b for b in WORDS), np.uint8)
SPACES = b" " * (SEQUENCE - 1)
#: Marks the key of a sequence that lacks its last byte.
CONTEXT = 1 << (8 * SEQUENCE)


class Words:
    """The distinct words of some texts and the sequences in them.

    Each word has spaces before it and one after it, which is foretold too.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        _, offsets, body = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        plain = LETTERS[np.frombuffer(body or b"", np.uint8)[ends[0]:ends[-1]]]
        words = pc.split_pattern(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)), " ")
        self.first = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        self.at = coded.indices.to_numpy()
        size = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
        #: Bytes foretold in each word; the empty word between two spaces has none.
        self.letters = np.where(size > 0, size + 1, 0)
        joined = np.frombuffer(SPACES + SPACES.join(x.encode() for x in coded.dictionary.to_pylist()) + SPACES, np.uint8).astype(np.int64)
        before = np.cumsum(size + len(SPACES)) - size - len(SPACES)
        self.owner = np.repeat(np.arange(len(size)), self.letters)
        place = np.arange(len(self.owner)) + np.repeat(before - np.cumsum(self.letters) + self.letters, self.letters)
        self.sequences = sum(joined[place + k] << (8 * (SEQUENCE - 1 - k)) for k in range(SEQUENCE)) if len(place) else place

    def texts_sum(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of ``values``, one for each distinct word."""
        total = np.concatenate([[0], np.cumsum(values[self.at])])
        return total[self.first[1:]] - total[self.first[:-1]]


def count_sequences(docs: DataFrame, text: str, label: str) -> DataFrame:
    """``sequence, toxic, ordinary``: how often each stands in texts labelled 1 and 0; unlabelled texts count for neither."""
    source = docs.select(docs[f"`{text}`"].alias("text"), docs[f"`{label}`"].cast("int").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                words = Words(part.column("text"))
                labels = np.repeat(pc.fill_null(part.column("label"), -1).to_numpy(), np.diff(words.first))
                found, back = np.unique(words.sequences, return_inverse=True)
                counts = []
                for wanted in (1, 0):
                    times = np.bincount(words.at[labels == wanted], minlength=len(words.letters))
                    counts.append(np.bincount(back, times[words.owner], len(found)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts)], names=["sequence", "toxic", "ordinary"])

    counted = source.mapInArrow(run, "sequence bigint, toxic bigint, ordinary bigint")
    return counted.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _without_first(sequence: str, size: int) -> Column:
    return F.col(sequence).bitwiseAND((1 << (8 * (size - 1))) - 1)


def _same_start() -> Window:
    """Sequences that differ in the last byte only: 256 at most."""
    return Window.partitionBy(F.shiftright("sequence", 8))


def with_shared_chance(sequences: DataFrame, size: int) -> DataFrame:
    """``sequences`` (distinct, ``size`` bytes) with ``shared``: how likely the last byte is after those between it and the first.

    Sequences count by the number of different bytes before them, not by how
    often they come up, and shorter ones stand in for what is rare.
    """
    if size == 1:
        return sequences.withColumn("shared", F.lit(1 / 256))
    shorter = sequences.groupBy(_without_first("sequence", size).alias("sequence")).agg(F.count("*").alias("kinds"))
    same = _same_start()
    chance = (F.col("kinds") - DISCOUNT + DISCOUNT * F.count("*").over(same) * F.col("shared")) / F.sum("kinds").over(same)
    chances = with_shared_chance(shorter, size - 1).select(F.col("sequence").alias("end"), chance.alias("shared"))
    return sequences.withColumn("end", _without_first("sequence", size)).join(chances, "end").drop("end")


def learn_weights(docs: DataFrame, *, text: str = "text", label: str = "toxic") -> DataFrame:
    """The table ``key, weight`` of both models, from texts labelled 1 (toxic), 0 (ordinary) or null (unknown).

    Every text is counted, whole; other labels count as unknown.  Its size
    follows the variety of byte sequences, not the number of texts.
    """
    same, toxic, ordinary = _same_start(), F.col("toxic"), F.col("ordinary")
    table = with_shared_chance(saved(count_sequences(docs, text, label)), SEQUENCE)

    def left_over(n: Column) -> Column:
        return F.coalesce(DISCOUNT * F.count_if(n > 0).over(same) / F.nullif(F.sum(n).over(same), F.lit(0)), F.lit(1.0))

    def chance(n: Column, rest: str) -> Column:
        return F.when(n > 0, (n - DISCOUNT) / F.sum(n).over(same)).otherwise(0.0) + F.col(rest) * F.col("shared")

    table = table.withColumn("toxic_rest", left_over(toxic)).withColumn("ordinary_rest", left_over(ordinary))
    start = F.log(F.col("toxic_rest") / F.col("ordinary_rest"))
    whole = F.log(chance(toxic, "toxic_rest") / chance(ordinary, "ordinary_rest"))
    table = saved(table.select("sequence", F.shiftright("sequence", 8).alias("start"), start.alias("of_start"), whole.alias("whole")))
    starts = table.select((F.col("start") + CONTEXT).alias("key"), F.col("of_start").alias("weight")).distinct()
    return table.select(F.col("sequence").alias("key"), (F.col("whole") - F.col("of_start")).alias("weight")).union(starts).where("abs(weight) > 1e-12")


def append_ratio(docs: DataFrame, weights: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_ratio``: how much likelier the toxic model finds each letter, in nats; 0 for texts without words.

    An input column of that name is replaced.
    """
    weights, context = saved(weights), docs.sparkSession.sparkContext
    passes = max(1, -(-weights.count() // ROWS_PER_PASS))
    done, total = docs.drop("toxic_ratio"), F.lit(0.0)
    for number in range(passes):
        rows = weights.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toArrow()
        order = np.argsort(keys := rows["key"].to_numpy())
        shared = context.broadcast((np.append(keys[order], -1), np.append(rows["weight"].to_numpy()[order], 0.0)))

        def start(shared=shared):
            keys, values = shared.value

            def weigh(wanted: np.ndarray) -> np.ndarray:
                at = np.searchsorted(keys[:-1], wanted)
                return np.where(keys[at] == wanted, values[at], 0.0)

            def compute(texts: pa.Array) -> list:
                words = Words(texts)
                found = weigh(words.sequences) + weigh((words.sequences >> 8) + CONTEXT)
                sums = words.texts_sum(np.bincount(words.owner, found, len(words.letters)))
                return [sums / (words.texts_sum(words.letters) + NEUTRAL_LETTERS)]

            return compute

        done = append_columns(done, text, f"toxic_ratio_{number} double", start)
        total = total + F.col(f"toxic_ratio_{number}")
    return done.withColumn("toxic_ratio", total).drop(*[f"toxic_ratio_{n}" for n in range(passes)])


@dataclass(frozen=True)
class Scale:
    """Turns a ratio into a score from 0 to 1; one half and more means toxic."""

    limit: float
    spread: float

    def score(self, ratio: Column) -> Column:
        return 1 / (1 + F.exp((self.limit - ratio) / self.spread))


def fit_scale(rated: DataFrame, *, ratio: str = "toxic_ratio", label: str = "toxic") -> Scale:
    """The limit with the fewest mistakes on labelled texts, best ones that the models didn't learn from.

    Mistakes are counted for all rows, by ratios in steps of ``STEP``; of equal
    limits the middle one is taken.  Without toxic texts none is, without
    ordinary ones all are.
    """
    rows = rated.select(F.round(F.col(ratio) / STEP).cast("long").alias("step"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = rows.groupBy("step").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).orderBy("step").collect()
    steps, toxic, ordinary = np.array(counts, np.int64).reshape(-1, 3).T
    limits = np.concatenate([steps[:1] - 1000, steps[:-1] + np.diff(steps) / 2, steps[-1:] + 1000]) * STEP if len(steps) else np.zeros(1)
    mistakes = np.concatenate([[0], np.cumsum(toxic)]) + ordinary.sum() - np.concatenate([[0], np.cumsum(ordinary)])
    best = np.flatnonzero(mistakes == mistakes.min())
    return Scale(float(limits[best[len(best) // 2]]), SPREAD)
