"""Repair of conversations whose turns don't alternate as they should.

A whole conversation is an optional system turn and then user and assistant
turns in pairs.  Each turn is kept, given another role or deleted, at the least
total price.  The plan is found by divide and conquer: costs from the front and
from the back meet in the middle of the conversation, the best state there is
fixed, and both halves are solved alone, so memory grows with the number of
turns only, by a few bytes each.

Adding an empty turn would cost ``INSERT``, but never pays: without it and its
partner, of which at most one and a system turn before them must be deleted,
the conversation is whole too and cheaper.  So no plan has such a turn.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

KEEP, REROLE, DELETE, INSERT, KEEP_TRUNCATED = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"
#: Turns of unfinished conversations that a task holds in memory; more wait on its disk.
MEMORY_BYTES = 64 << 20

#: What was said so far: nothing, a system turn, a user's or an assistant's last.  A conversation may end in the first and the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
#: (role's initial, state before) -> state after.
ALLOWED = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS, FAULTS = ["s", "u", "a", ""], [None, TRUNCATED, DUPLICATE, BLANK]


def _moves(code: int) -> list[list[tuple[int, str, int]]]:
    """For each state, the (price, edit, next state) open to a turn with this code."""
    fault, initial = FAULTS[code // 4], INITIALS[code % 4]
    found = [[(DELETE, "D", state)] for state in range(4)]
    if fault in (None, TRUNCATED):
        extra = KEEP_TRUNCATED if fault else 0
        for (role, state), after in ALLOWED.items():
            if role == initial:
                found[state].append((KEEP + extra, "K", after))
            if after in ROLE_NAMES:
                found[state].append((REROLE + extra, "R", after))
    return found


MOVES = [_moves(code) for code in range(16)]


def _forward(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """The least cost of reaching each state, and the rank of its first plan in alphabetical order."""
    best = {start: (0, 0)}
    for code in codes:
        found: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in best.items():
            for price, edit, after in MOVES[code][state]:
                plan = (cost + price, rank, edit)
                if after not in found or plan < found[after]:
                    found[after] = plan
        # Different states have different plans of equal length, so the ranks keep their order.
        order = sorted(found, key=lambda state: found[state][1:])
        best = {state: (found[state][0], rank) for rank, state in enumerate(order)}
    return best


def _backward(codes: bytes, end: int) -> dict[int, int]:
    """The least cost of getting from each state to ``end``."""
    left = {end: 0}
    for code in reversed(codes):
        open_moves = {state: [price + left[after] for price, _, after in MOVES[code][state] if after in left] for state in range(4)}
        left = {state: min(costs) for state, costs in open_moves.items() if costs}
    return left


def _between(codes: bytes, start: int, end: int) -> str:
    """The cheapest edits that lead from ``start`` to ``end``, the first in alphabetical order."""
    if len(codes) == 1:
        return min((price, edit) for price, edit, after in MOVES[codes[0]][start] if after == end)[1]
    half = len(codes) // 2
    before, after = _forward(codes[:half], start), _backward(codes[half:], end)
    crossing = min(before.keys() & after.keys(), key=lambda state: (before[state][0] + after[state], before[state][1]))
    return _between(codes[:half], start, crossing) + _between(codes[half:], crossing, end)


def plan_edits(codes: bytes) -> str:
    """``K``, ``R`` or ``D`` for each turn of a conversation, given as codes (see :func:`turn_code`)."""
    if not codes:
        return ""
    reached = _forward(codes, NOTHING)
    return _between(codes, NOTHING, min((state for state in ENDS if state in reached), key=reached.get))


@lru_cache(100_000)
def _short_plan(codes: bytes) -> str:
    return plan_edits(codes)


def turn_code(role: str | None, fault: str | None) -> int:
    return 4 * FAULTS.index(fault) + (INITIALS.index(role[0]) if role and role[0] in "sua" else 3)


def repaired_roles(codes: bytes, edits: str) -> Iterator[str | None]:
    """The role that each turn is given by ``edits``; None where it keeps its own or goes."""
    state = NOTHING
    for code, edit in zip(codes, edits, strict=True):
        state = next(after for _, move, after in MOVES[code][state] if move == edit)
        yield ROLE_NAMES[state] if edit == "R" else None


class Turns:
    """Record batches in order, on the task's own disk beyond ``MEMORY_BYTES``."""

    def __init__(self):
        self.file, self.sizes, self.schema = tempfile.SpooledTemporaryFile(MEMORY_BYTES), [], None

    def add(self, batch: pa.RecordBatch) -> None:
        body, self.schema = batch.serialize(), batch.schema
        self.sizes.append(self.file.write(body.to_pybytes()))

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        self.file.seek(0)
        for size in self.sizes:
            yield pa.ipc.read_record_batch(self.file.read(size), self.schema)


def whole_conversations(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[Turns]:
    """The sorted rows in parts that each hold whole conversations."""
    held, last = Turns(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_pylist()
        cut = len(keys) - 1
        while cut and keys[cut - 1] == keys[-1]:
            cut -= 1
        if cut:
            held.add(batch.slice(0, cut))
        if held.sizes and (cut or keys[0] != last):
            yield held
            held = Turns()
        held.add(batch.slice(cut))
        last = keys[-1]
    yield held


def _faults(part: Turns, conv_id: int, role: int, text: int) -> Iterator[tuple[object, str | None, str | None]]:
    """(conversation, role, first fault) of each turn."""
    current, seen = None, set()
    for batch in part:
        for key, who, said in zip(*(batch.column(c).to_pylist() for c in (conv_id, role, text)), strict=True):
            if key != current:
                current, seen = key, set()
            same = xxhash.xxh3_128_digest(f"{-1 if who is None else len(who)}:{who}:{said}".encode("utf-8", "surrogatepass"))
            end = (said or "").rstrip(SPACE)[-1:]
            yield key, who, BLANK if not end else DUPLICATE if same in seen else None if end in ".!?" else TRUNCATED
            seen.add(same)


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with ``fault``, ``edit`` and ``repaired_role``, each conversation's rows in order.

    Turns are taken by number (null first), then role and text.  ``fault`` is
    the first that holds: ``blank`` (no text but white space), ``duplicate``
    (same role and text as an earlier turn) or ``truncated`` (the text doesn't
    end in ``.``, ``!`` or ``?``).  ``edit`` is ``K`` (keep), ``R`` (give the role
    in ``repaired_role``) or ``D`` (delete; blank and duplicate turns always are).
    Of equally cheap plans the first in alphabetical order is taken.  Rows that
    aren't deleted form a whole conversation, or there are none.

    A null or empty role fits nowhere and null text is blank.  Rows without a
    conversation form one together.  Extra columns are kept; those with the
    names of new ones are replaced.  An empty table gives an empty result.

    A conversation is repaired in one task, as each turn depends on all others;
    that task holds some bytes for each turn, and long texts wait on its disk.
    """
    added = ["fault", "edit", "repaired_role"]
    kept = turns.select(*[turns[f"`{f.name}`"] for f in turns.schema if f.name.lower() not in added])
    schema = StructType([*kept.schema])
    for name in added:
        schema = schema.add(name, StringType())
    keys = [f"`{c}`" for c in (conv_id, turn, role, text)]
    conv_at, role_at, text_at = (kept.columns.index(c) for c in (conv_id, role, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_conversations(batches, conv_at):
            faults, codes, edits, roles = bytearray(), bytearray(), [], []

            def finish() -> None:
                whole = bytes(codes)
                edits.append((_short_plan if len(whole) < 100 else plan_edits)(whole))
                roles.extend(repaired_roles(whole, edits[-1]))
                codes.clear()

            current = None
            for key, who, fault in _faults(part, conv_at, role_at, text_at):
                if key != current:
                    finish()
                    current = key
                faults.append(FAULTS.index(fault))
                codes.append(turn_code(who, fault))
            finish()
            plan, at = "".join(edits), 0
            for batch in part:
                rows = slice(at, at := at + batch.num_rows)
                new = ([FAULTS[f] for f in faults[rows]], list(plan[rows]), roles[rows])
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x, pa.string()) for x in new]], names=schema.names)

    return kept.repartition(*keys[:1]).sortWithinPartitions(*keys).mapInArrow(run, schema)


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")


class Summary:
    """What is told of one conversation; its turns come in order and aren't kept."""

    def __init__(self):
        self.faults, self.cost, self.illegal, self.edits = dict.fromkeys(FAULTS, 0), 0, 0, bytearray()
        self.first = self.last = self.before = None
        self.numbers, self.checksum, self.written = 0, hashlib.sha256(), False

    def add(self, number: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        if number is not None and number != self.last:
            self.first, self.last, self.numbers = number if self.first is None else self.first, number, self.numbers + 1
        initial = (role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.faults[fault] += 1
        self.edits += edit.encode()
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE}[edit] + KEEP_TRUNCATED * (edit != "D" and fault == TRUNCATED)
        if edit != "D":
            self.checksum.update(f"{chr(10) * self.written}{new_role or role}:{text}".encode("utf-8", "surrogatepass"))
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, self.cost,
                self.edits.decode(), self.checksum.hexdigest())


def repair_report(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the price of its repair, the edits and a checksum of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other, ``audit`` has
    one letter for each turn, and ``repaired_sha256`` covers the repaired turns
    as lines of ``role:text``.  See :func:`repair_conversations` for odd rows.
    """
    names = [conv_id, turn, role, text, "fault", "edit", "repaired_role"]
    source = turns.select(*[turns[f"`{c}`"].alias(n) for c, n in zip(names[:4], ("conv_id", "turn", "role", "text"))])
    schema = StructType([source.schema["conv_id"], *StructType.fromDDL(REPORT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape, current, summary, done = to_arrow_schema(schema), None, None, []
        for batch in batches:
            for key, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or key != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = key, Summary()
                summary.add(*rest)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], f.type) for k, f in enumerate(shape)], schema=shape)
            done = []
        if summary:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((current, *summary.row()), shape)], schema=shape)

    # The rows of a conversation still follow each other in order.
    return repair_conversations(source).mapInArrow(run, schema).withColumnRenamed("conv_id", conv_id)
