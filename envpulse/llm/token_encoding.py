"""Fast exact token ids for many texts that share words.

A byte-pair tokenizer never merges across certain places, among them the
start of a word after a space.  So each distinct word is encoded once by the
``tokenizers`` library and its ids are reused wherever the word comes up.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words that a worker remembers before it starts anew.
WORDS_KEPT = 700_000
#: Marks that always start a new token after a letter.
MARKS = ",.!?;:&%$#*"
#: White space as Unicode has it.
WHITE = "[" + "".join(f"\\x{{{c:x}}}" for c in [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]) + "]"
#: A space inside a run of white space: such runs are split by other rules.
INNER_SPACE = f"{WHITE} (?:{WHITE}|\\z)"
#: In lower case this letter ends in a combining dot, which marks after it would join.
DOTTED = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


class WordEncoder:
    """Ids of whole texts, word by word.

    ``keeps_spaces``: a space belongs to the word after it (byte-level
    tokenizers); otherwise white space is dropped.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.before = " " if keeps_spaces else ""
        self.keeps_spaces = keeps_spaces
        self.forget()

    def forget(self) -> None:
        self.code: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int32)  # word k has the ids from ends[k] to ends[k + 1]

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _codes(self, pieces: list[str]) -> np.ndarray:
        """Numbers of the pieces, of which the new ones are encoded first."""
        if new := [x for x in dict.fromkeys(pieces) if x not in self.code]:
            made = self._encode(new)
            known, end = len(self.code), int(self.ends[len(self.code)])
            ends = end + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))
            while len(self.ends) <= known + len(new):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ends[known + 1:known + 1 + len(new)] = ends
            self.ids[end:ends[-1]] = np.fromiter(chain.from_iterable(made), np.uint32, ends[-1] - end)
            self.code.update(zip(new, range(known, known + len(new))))
        return np.fromiter(map(self.code.__getitem__, pieces), np.int32, len(pieces))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (null: empty), each followed by ``end_id``, and the number of each text's ids."""
        if len(self.code) > WORDS_KEPT:
            self.forget()
        texts = pc.fill_null(texts, "")
        odd = np.zeros(len(texts), bool)
        if self.keeps_spaces:
            odd = pc.match_substring_regex(texts, INNER_SPACE).to_numpy(zero_copy_only=False)
            odd |= pc.starts_with(texts, " ").to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts) if odd.any() else texts
        words = pc.split_pattern(plain, " ")
        first = 2 * (words.offsets.to_numpy() - words.offsets[0].as_py())
        coded = words.flatten().dictionary_encode()
        # A word is its stem and the marks at its end, if the stem ends in a letter or digit.
        stems = pc.utf8_rtrim(coded.dictionary, MARKS)
        parted = pc.and_not(pc.match_substring_regex(stems, r"[\pL\pN]\z"), pc.ends_with(stems, DOTTED))
        stems = pc.if_else(parted, stems, coded.dictionary)
        whole, stems = (x.to_numpy(zero_copy_only=False).tolist() for x in (coded.dictionary, stems))
        marks = [w[len(x):] for w, x in zip(whole, stems)]
        pairs = np.stack([self._codes([self.before + x for x in stems]), self._codes(marks)], axis=1)
        code = pairs[coded.indices.to_numpy()].ravel()
        size = self.ends[code + 1] - self.ends[code]
        if self.keeps_spaces:  # the first word of a text has no space before it
            size[first[:-1]] = size[first[:-1] + 1] = 0
        total = np.cumsum(size, dtype=np.int32)
        flat = self.ids[np.arange(total[-1] if len(total) else 0, dtype=np.int32) + np.repeat(self.ends[code] - total + size, size)]
        at = np.concatenate([[0], total])[first]
        heads = [[]] * len(texts)
        if self.keeps_spaces:
            heads = self._encode([x if alone else x.partition(" ")[0] for x, alone in zip(texts.to_pylist(), odd)])
        # Between two texts stand the end of the first and the head of the second.
        sizes = np.fromiter(map(len, heads), np.int64, len(heads))
        between = np.fromiter(chain.from_iterable([end_id, *x] for x in heads), np.uint32, len(heads) + sizes.sum())
        joined = np.insert(flat, np.repeat(at[:-1], sizes + 1), between)
        return np.append(joined[1:], np.uint32(end_id)), np.diff(at) + sizes + 1


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def word_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it is kept between tasks."""
    if (path, keeps_spaces) not in _ENCODERS:
        _ENCODERS[path, keeps_spaces] = WordEncoder(path, keeps_spaces)
    return _ENCODERS[path, keeps_spaces]

