"""Row-wise work in Arrow batches, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from envpulse.config import work_root

#: Text handled at once by one task; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

#: A-Z to a-z, all other bytes unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As LOWER, and every ASCII byte that is neither a letter nor a digit to a space.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only) of ASCII letters, digits and all non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(WORDS).split() if text else []


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``limit`` bytes in each part."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(int(start), int(end - start))


def append_columns(docs: DataFrame, text: str, added: str, start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``docs`` with the columns of the DDL schema ``added``, computed from column ``text``.

    ``start()`` runs once in each task and returns the function from a slice of
    texts to one array or list for each new column.  An input column with the
    name of a new one (in any case) is replaced.  Row order and count stay.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f.name for f in docs.schema if f.name.lower() not in names]
    # Arrow gets the columns by number, as names with dots can't be sent there.
    sent = {n: f"c{k}" for k, n in enumerate(dict.fromkeys([*kept, text]))}
    source = docs.select(*[docs[f"`{n}`"].alias(c) for n, c in sent.items()])
    schema = StructType([*[docs.schema[n] for n in kept], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute, kinds = start(), [to_arrow_type(f.dataType) for f in new]
        for batch in batches:
            for part in slices(batch, sent[text]):
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(compute(part.column(sent[text])), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*[part.column(sent[n]) for n in kept], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder; its lineage ends there."""
    work_root(df.sparkSession)
    return df.checkpoint()
