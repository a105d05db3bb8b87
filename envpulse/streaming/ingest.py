"""Streaming ingest: NDJSON drops -> store, committed per micro-batch.

Each micro-batch is uploaded like a batch file: new sessions first, then
new package pairs (both anti-joined against the store, so lateness is
unbounded and nothing is dropped for its age), then one audit row named
after the stream and the batch id.  A batch replayed after a failure finds its
rows and its audit row already stored and adds nothing.  A stream with a new
checkpoint is another stream, whose batches are numbered anew.  No watermark is used: the
store itself is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from envpulse.operators.events import read_flat_events
from envpulse.operators.packages import Allowlist
from envpulse.plans.ingest import upload_events
from envpulse.sources.store import PACKAGES_TABLE, RUNS_TABLE, SESSIONS_TABLE, Store

BATCH_INPUT_PREFIX = "stream-batch-"


def ingest_stream(store: Store, lines: DataFrame, checkpoint: str, allowlist: Allowlist,
                  available_now: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Start the streaming ingest of drop lines ``(drop_file, text)`` into ``store``.

    Every ``compact_every`` batches the months that many small files have
    gathered in are written anew; other months stay as they are.
    """

    def upload_batch(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        name = f"{BATCH_INPUT_PREFIX}{stream}-{batch_id}"
        audited = store.runs().where(F.col("input_file") == name).limit(1).count() > 0
        numbered = batch.withColumn("line_no", F.monotonically_increasing_id())
        upload_events(store, read_flat_events(numbered), ["drop_file", "line_no"], allowlist, name, audited=audited)
        if compact_every and (batch_id + 1) % compact_every == 0:
            for table in (SESSIONS_TABLE, PACKAGES_TABLE, RUNS_TABLE):
                store.compact(table)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upload_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
