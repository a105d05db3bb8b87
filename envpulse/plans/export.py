"""Export the store to an external database through Spark's JDBC writer.

Sessions go first, then packages, then audit rows, each anti-joined against
the keys already in the target so that a repeated export adds nothing
(the target's own primary keys then never fire).  Only the key columns of
the target are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from envpulse.sources.store import Store

# Store table -> (default target table, key columns).
TARGET_TABLES = {"sessions": ("env_sessions", ["event_hash"]),
                 "session_packages": ("session_packages", ["event_hash", "package_name"]),
                 "ingest_runs": ("ingest_runs", ["id"])}


def _missing(spark, rows: DataFrame, url: str, table: str, keys: list[str], props: dict) -> DataFrame:
    existing = spark.read.jdbc(url, f"(SELECT {', '.join(keys)} FROM {table}) k", properties=props)
    return rows.join(existing, keys, "left_anti")


def export_jdbc(store: Store, url: str, properties: dict[str, str], batch_size: int = 5000,
                table_names: dict[str, str] | None = None) -> dict[str, int]:
    """Append the store's rows that the target lacks; returns rows written per table.

    ``table_names`` maps store tables to target table names when they differ
    from the defaults.
    """
    spark = store.spark
    props = {**properties, "batchsize": str(batch_size)}
    written = {}
    for name in ("sessions", "session_packages", "ingest_runs"):
        table, keys = TARGET_TABLES[name]
        table = (table_names or {}).get(name, table)
        rows = _missing(spark, store.read(name), url, table, keys, props).cache()
        written[name] = rows.count()
        rows.write.jdbc(url, table, mode="append", properties=props)
        rows.unpersist()
    return written
