"""Schemas of the inputs, the store tables and the flat event records."""

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, T = StringType(), IntegerType(), LongType(), TimestampType()

LOG_FILES = _schema(("path", S), ("kind", S), ("modified_at", T))
LOG_LINES = _schema(("path", S), ("line_no", I), ("text", S))
DUMP_LINES = _schema(("drop_file", S), ("line_no", I), ("text", S), ("arrived_at", T))
PACKAGE_SPECS = _schema(("spec_file", S), ("line_no", I), ("text", S))

SESSIONS = _schema(("event_hash", S), ("event_time", T), ("env_name", S), ("user_id", S),
                   ("pid", L), ("sys_executable", S), ("sys_prefix", S),
                   ("source_file", S), ("source_line", I), ("inserted_at", T))
SESSION_PACKAGES = _schema(("event_hash", S), ("package_name", S), ("inserted_at", T))
INGEST_RUNS = _schema(("id", L), ("run_at", T), ("input_file", S), ("rows_in_file", L),
                      ("rows_parsed", L), ("bad_rows", L))

# One flat event: what the dump writes per parsed log line and the upload reads.
FLAT_EVENT = _schema(("env_name", S), ("user_id", S), ("timestamp", S), ("pid", L),
                     ("sys_executable", S), ("sys_prefix", S),
                     ("packages", ArrayType(S, True)), ("source_file", S),
                     ("source_line", I))

INPUT_TABLES = {
    "log_files": LOG_FILES, "log_lines": LOG_LINES, "dump_lines": DUMP_LINES,
    "package_specs": PACKAGE_SPECS, "env_sessions": SESSIONS,
    "session_packages": SESSION_PACKAGES, "ingest_runs": INGEST_RUNS,
}

SUMMARY_COLUMNS = ["rows_in_file", "rows_parsed", "bad_rows", "packages_inserted",
                   "packages_skipped_untracked", "packages_deleted_existing",
                   "tracked_packages_count", "mode"]
