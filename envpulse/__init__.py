"""envpulse: usage analytics for shared Python environments on Spark.

Every process start in a shared environment logs one JSON line naming the
modules it imported.  envpulse turns those logs into a small analytics store
(one session row per UTC day, environment and user, plus the allowlisted
packages each session used) and answers usage questions over it: daily,
weekly and monthly rollups, package rankings, top users and watch-list trends.

Layout
------
- ``functions``: column expressions (JSON gate, ISO timestamps, session keys,
  package-name rules).
- ``sources``: readers for the log tree, NDJSON drops, spec files and the
  store of Parquet tables by month.
- ``operators``: DataFrame -> DataFrame building blocks (sessions, packages,
  usage views, data-quality checks).
- ``plans``: end-to-end jobs (dump, upload, ingest, cleanup, dashboard reports,
  SQL views) and the named jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest and rollups.
"""

from envpulse.config import configure

__all__ = ["configure"]
