"""Language identification by compression.

Each language has a dictionary of raw sample text.  A text is compressed with
each dictionary in turn; the language whose dictionary makes it smallest wins.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.llm.batches import WORDS, append_columns

#: Bounds of the training sample: documents of a language, characters of each, bytes of a dictionary.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 1000, 110 << 10
#: A text is compressed in blocks of so many bytes, so that the dictionary counts all along it.
BLOCK_BYTES = 4096
LEVEL = 12
#: Below this share of size saved over the next best language, the answer is not trusted.
MIN_MARGIN = 0.002

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def plain(text: str) -> bytes:
    """Lower-case text with white space for every ASCII character that is no letter or digit."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(WORDS).split())


def language_dictionaries(labelled: DataFrame, *, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text of each language, from rows with a text and a language.

    About ``SAMPLE_DOCS`` different texts of each language are drawn by a hash, which is the same in every run; the sample that reaches the driver
    is bounded for each language by ``SAMPLE_DOCS`` times ``SAMPLE_CHARS``.
    """
    rows = labelled.select(F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # Copies count once, as they do in the sample.
    shares = rows.groupBy("lang").agg((F.lit(2.0 * SAMPLE_DOCS) / F.approx_count_distinct("text")).alias("share"))
    drawn = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = rows.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")
    found: dict[str, list[str]] = {}
    for row in sample.distinct().orderBy("lang", F.xxhash64("text")).toLocalIterator():
        if len(found.setdefault(row["lang"], [])) < SAMPLE_DOCS:
            found[row["lang"]].append(row["text"])
    return {k: b" ".join(map(plain, texts))[-DICTIONARY_BYTES:] for k, texts in sorted(found.items())}


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.by_language, self.dictionaries, self.grams = {}, dictionaries, {}
        for name, content in dictionaries.items():
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            self.by_language[name] = zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_content_size=False)

    def fine_size(self, body: bytes, name: str) -> float:
        """Bits for ``body`` if each byte is foretold by the three before it, as they follow in the dictionary."""
        if name not in self.grams:
            held = self.dictionaries[name]
            self.grams[name] = Counter(held[k:k + n] for n in (3, 4) for k in range(len(held) - n + 1))
        seen = self.grams[name]
        return sum(log2((seen[body[k:k + 3]] + 1) / (seen[body[k:k + 4]] + 1 / 256)) for k in range(len(body) - 3))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of size that it saves over the next best (0 to 1)."""
        if not text or not self.by_language or not LETTER.search(text):
            return UNKNOWN, 0.0
        # The outer spaces let the first and the last word match as whole words.
        body = b" " + plain(text) + b" "
        blocks = [body[k:k + BLOCK_BYTES] for k in range(0, len(body), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in self.by_language.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        margin = 1 - sizes[0][0] / max(1, sizes[1][0])
        if margin < MIN_MARGIN:  # whole bytes are too coarse for short texts
            near = [name for size, name in sizes if 1 - sizes[0][0] / max(1, size) < MIN_MARGIN]
            sizes = sorted((self.fine_size(body, name), name) for name in near)
            margin = 1 - sizes[0][0] / max(1, sizes[1][0])
        return sizes[0][1], margin


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_sure``.

    ``lang_pred`` is ``und`` with score 0 for null texts and texts without a
    letter, and for every text if no language was learned.  ``lang_sure`` is
    false for these and where the margin is under ``MIN_MARGIN``, also in
    fractions of bits, which decide between languages of nearly equal size.  Ties go to
    the first language by name.  Every row is kept; input columns with these
    names are replaced.
    """
    def start():
        compressors = Compressors(dictionaries)

        def compute(texts: pa.Array) -> list:
            found = [compressors.predict(t) for t in texts.to_pylist()]
            return [[x[0] for x in found], [x[1] for x in found], [x[1] >= MIN_MARGIN for x in found]]

        return compute

    return append_columns(docs, text, "lang_pred string, lang_score double, lang_sure boolean", start)
