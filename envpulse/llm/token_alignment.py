"""How the tokens of two tokenizers lie over each other in the same text.

Every token covers some bytes.  As sparse matrices of tokens by bytes, the first
tokenizer's times the other's transposed gives the links: all pairs of tokens
that share bytes.  Places where tokens of both end cut a text into groups, whose
matrices hold the tokens of both sides that stand for the same stretch of text.

Tokenizers hardly ever join a word with white space after it, so each distinct
word, with the white space before it, is worked out once in each task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.batches import append_columns, saved, slices

#: White space as Unicode has it.
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Marks that are parted from the letters before them.
MARKS = ",.;:!?|#$%&*-"
LETTER = re.compile(r"[^\W\d_]")
#: Words that a task remembers before it starts anew.
WORDS_KEPT = 500_000
WORDS_AT_ONCE = 1000
#: Pairs of ids that one pass over the text carries to every task; more pairs take more passes.
PAIRS_PER_PASS = 8_000_000
#: A pair of ids as one number.
PAIR = 1 << 32

TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level(piece: str) -> bytes:
    """The bytes that a byte-level tokenizer writes as ``piece``: visible Latin-1 stands for itself, the rest is numbered from 256."""
    if not hasattr(byte_level, "codes"):
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_level.codes = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return bytes(byte_level.codes[c] for c in piece) if all(c in byte_level.codes for c in piece) else piece.encode()


class Vocabulary:
    """The bytes of every token, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.body = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.body[spans(self.start[ids], self.size[ids])]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each span, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def product(a_rows: np.ndarray, a_columns: np.ndarray, b_rows: np.ndarray, b_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of A times B, two sparse matrices of ones.

    ``a_rows[i]`` to ``a_rows[i + 1]`` are the places of row i in ``a_columns``.
    Each row of A gathers the rows of B that its columns name.
    """
    sizes = np.diff(b_rows)[a_columns]
    row = np.repeat(np.repeat(np.arange(len(a_rows) - 1), np.diff(a_rows)), sizes)
    column = b_columns[spans(b_rows[:-1][a_columns], sizes)]
    width = int(b_columns.max(initial=0)) + 1
    found, value = np.unique(row * width + column, return_counts=True)
    return found // width, found % width, value


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Words with the white space before them, and apart from them what follows from the first of ``MARKS``.

    Byte-level tokenizers never join what is parted here.  Other vocabularies have a few pieces that reach across, such
    as a comma with a carriage return; at these characters a text isn't cut.
    """
    pairs = {(a, b) for p in pieces for a, b in zip(p, p[1:])}
    signs = lambda found: "".join(map(re.escape, sorted(set(found))))
    space, word = f"[{WHITE}]", f"[^{WHITE}]"
    joined = signs(b for a, b in pairs if a not in WHITE and b in WHITE)
    before = signs(a for a, b in pairs if b in MARKS and LETTER.match(a))
    uncut = f"(?:[{joined}]{space}*{word}*)*" if joined else ""
    stem = f"{space}*{LETTER.pattern}++" + (f"(?<![{before}])" if before else "") + f"(?=[{re.escape(MARKS)}])"
    return re.compile(f"{stem}|{space}*{word}+{uncut}|{space}+")


class Words:
    """The distinct words that a task has met, with their tokens laid over each other."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.vocabulary = (
            Vocabulary([byte_level(self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]),
            Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]))
        self.pattern = word_pattern([p.replace("▁", " ") for p in pieces])
        # Each id as text, followed by the sign between tokens, sides and groups.
        self.written = [f"{k}{sign}" for sign in ",|;" for k in range(max(len(v.size) for v in self.vocabulary))]
        self.forget()

    def forget(self) -> None:
        self.code: dict[str, int] = {}
        self.groups: list[str] = []
        self.totals = np.zeros((len(TOTALS), 0), np.int64)
        self.differs = np.zeros(0, bool)
        self.links, self.n_links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, side: int, texts: list[str]) -> list[list[int]]:
        if side == 0:
            return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The second tokenizer puts a space before each text, which never joins a newline; both are taken off again.
        return [ids[2:] for ids in self.b.encode(["\n" + t for t in texts], num_threads=1)]

    def _tokens(self, side: int, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the number of each word's: none if the tokens don't spell it.

        Many words are encoded as one text, unless they turn out to be joined or changed by that.
        """
        vocabulary, ids, counts = self.vocabulary[side], [], []
        texts = [words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        todo = list(zip(texts, self._encode(side, ["".join(t) for t in texts])))[::-1]
        while todo:
            text, found = todo.pop()
            found, body = np.array(found, np.int64), [w.encode() for w in text]
            ends = np.cumsum(vocabulary.size[found])
            word_ends = np.cumsum([len(w) for w in body])
            last = np.searchsorted(ends, word_ends)
            if vocabulary.spell(found).tobytes() == b"".join(body) and (ends[last] == word_ends).all():
                ids.append(found)
                counts.append(np.diff(last, prepend=-1))
            elif len(text) == 1:
                counts.append([0])
            else:
                todo += [([w], alone) for w, alone in zip(text, self._encode(side, text))][::-1]
        return np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate(counts)

    def _learn(self, words: list[str]) -> None:
        # White space at the end would run on into the next word.
        words = sorted(words, key=lambda w: w[-1] in WHITE)
        apart = sum(w[-1] in WHITE for w in words)
        parts = [words[:len(words) - apart], *([w] for w in words[len(words) - apart:])]
        sides = [tuple(map(np.concatenate, zip(*(self._tokens(side, part) for part in parts if part)))) for side in (0, 1)]
        right = (sides[0][1] > 0) & (sides[1][1] > 0)
        (a, n_a), (b, n_b) = [(ids[np.repeat(right, n)], np.where(right, n, 0)) for ids, n in sides]
        a_size, b_size = (v.size[ids] for v, ids in zip(self.vocabulary, (a, b)))
        a_end, b_end, length = np.cumsum(a_size), np.cumsum(b_size), int(a_size.sum())
        link_a, link_b, _ = product(np.append(0, a_end), np.arange(length), np.arange(length + 1), np.repeat(np.arange(len(b)), b_size))
        word_a, word_b = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))
        is_end = np.zeros((2, length + 1), bool)
        is_end[0, a_end] = is_end[1, b_end] = True
        cuts = np.flatnonzero(is_end.all(axis=0))
        group_a, group_b = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        n_groups = np.bincount(word_a, np.diff(group_a, prepend=-1), len(words)).astype(np.int64)
        n_links = np.bincount(word_a[link_a], minlength=len(words))
        # Group by group the tokens of one side, then those of the other; the last of a side and of a group has its own sign.
        last_a, last_b = (np.diff(g, append=len(cuts)) > 0 for g in (group_a, group_b))
        signs = len(self.written) // 3
        text = np.concatenate([a + signs * last_a, b + 2 * signs * last_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = [self.written[k] for k in text[order].tolist()]
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]
        self.code.update(zip(words, range(len(self.code), len(self.code) + len(words))))
        self.totals = np.concatenate([self.totals, [n_a, n_b, n_groups, n_links]], axis=1)
        self.differs = np.append(self.differs, ~right)
        self.links, self.n_links = np.append(self.links, a[link_a] * PAIR + b[link_b]), np.append(self.n_links, n_links)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of all texts, and where each text's begin; texts that the tokens don't spell have none."""
        if len(self.code) > WORDS_KEPT:
            self.forget()
        found = [self.pattern.findall(" " + t) if t else [] for t in texts.to_pylist()]
        words = list(chain.from_iterable(found))
        if new := [w for w in dict.fromkeys(words) if w not in self.code]:
            self._learn(new)
        codes = np.fromiter(map(self.code.__getitem__, words), np.int64, len(words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        wrong = np.bincount(np.repeat(np.arange(len(found)), sizes), self.differs[codes], len(found)) > 0
        return codes[np.repeat(~wrong, sizes)], np.append(0, np.cumsum(np.where(wrong, 0, sizes)))

    def links_of(self, codes: np.ndarray) -> np.ndarray:
        """Places in ``links`` of these words' links."""
        return spans((np.cumsum(self.n_links) - self.n_links)[codes], self.n_links[codes])


def count_links(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, text: str = "text") -> DataFrame:
    """``a_id, b_id, n_links, is_best``: how many pairs of overlapping tokens in all texts have these ids.

    ``is_best`` marks the ids most often linked with ``b_id``, ties included.
    """
    source = docs.select(docs[f"`{text}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                times = np.bincount(words.read(part.column("text"))[0], minlength=len(words.code))
                met = np.flatnonzero(times)
                pairs, back = np.unique(words.links[words.links_of(met)], return_inverse=True)
                counts = np.bincount(back, np.repeat(times[met], words.n_links[met]), len(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(pairs // PAIR), pa.array(pairs % PAIR), pa.array(counts.astype(np.int64))],
                                                 names=["a_id", "b_id", "n_links"])

    counts = source.mapInArrow(run, "a_id bigint, b_id bigint, n_links bigint").groupBy("a_id", "b_id").agg(F.sum("n_links").alias("n_links"))
    # One id is linked with as many others as there are ids, at most.
    return counts.withColumn("is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of both tokenizers' tokens for a space and the text.

    ``n_a``, ``n_b``: tokens; ``n_groups``, ``groups``: stretches at whose ends
    tokens of both end, as ``a1,a2|b1;a3|b2`` in decimal ids; ``n_links``: pairs
    of tokens that share bytes; ``count_sum``: for all of them, how many links in
    the whole table have the same two ids; ``n_best``: those whose ids are the
    commonest for the second one.

    Null and empty texts, and those that the tokens of one side don't spell
    exactly, have zeros, no groups and no part in the counts.  Special tokens
    inside a text are plain text.  Every row is kept; copies count each time.
    Input columns with these names are replaced.
    """
    counts, context = saved(count_links(docs, byte_tokenizer, piece_tokenizer, text=text)), docs.sparkSession.sparkContext
    passes = max(1, -(-counts.count() // PAIRS_PER_PASS))
    done, sums = docs.drop("n_best", "count_sum"), []
    for number in range(passes):
        part = counts.where(F.pmod(F.xxhash64("a_id", "b_id"), F.lit(passes)) == number)
        rows = part.select((F.col("a_id") * PAIR + F.col("b_id")).alias("pair"), "n_links", F.col("is_best").cast("long").alias("best")).toArrow()
        order = np.argsort(rows["pair"].to_numpy())
        # The pair -1 stands for those of other passes.
        shared = context.broadcast([np.append(rows[c].to_numpy()[order], end) for c, end in (("pair", -1), ("n_links", 0), ("best", 0))])
        first = number == 0

        def start(shared=shared, first=first):
            words, (pairs, n_links, best) = Words(byte_tokenizer, piece_tokenizer), shared.value
            known = np.zeros((2, 0), np.int64)  # both sums for each word

            def compute(texts: pa.Array) -> list:
                nonlocal known
                codes, begin = words.read(texts)
                if known.shape[1] > len(words.code):
                    known = known[:, :0]
                new = np.arange(known.shape[1], len(words.code))
                links = words.links[words.links_of(new)]
                at = np.searchsorted(pairs[:-1], links)
                at[pairs[at] != links] = len(pairs) - 1
                owner = np.repeat(np.arange(len(new)), words.n_links[new])
                more = [np.bincount(owner, values[at], len(new)).astype(np.int64) for values in (best, n_links)]
                known = np.concatenate([known, more], axis=1)
                values = np.concatenate([known, words.totals])[:, codes]
                total = np.concatenate([np.zeros((len(values), 1), np.int64), np.cumsum(values, axis=1)], axis=1)
                sums = list(total[:, begin[1:]] - total[:, begin[:-1]])
                if not first:
                    return sums[:2]
                written = [words.groups[k] for k in codes.tolist()]
                return [*sums, ["".join(written[a:b])[:-1] for a, b in zip(begin.tolist(), begin.tolist()[1:])]]

            return compute

        added = [f"n_best_{number}", f"count_sum_{number}", *(TOTALS if first else [])]
        done = append_columns(done, text, ", ".join(f"{c} bigint" for c in added) + ", groups string" * first, start)
        sums.append(added[:2])
    of = lambda k: sum((F.col(names[k]) for names in sums[1:]), F.col(sums[0][k]))
    return done.withColumn("n_best", of(0)).withColumn("count_sum", of(1)).drop(*chain.from_iterable(sums))
