"""From raw lines to flat events.

A line is *blank* when nothing is left after removing a byte-order mark and
stripping white space; it counts nowhere.  Otherwise it is an *event* when
the stripped text is exactly one JSON object, else a *bad line*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.operators.ordering import settle
from envpulse.functions.text import (as_json_string, as_scalar_text, as_string_array,
                                     as_whole_number, is_truthy, json_record,
                                     json_text_or_string, members, strip_bom_and_space)

BLANK, BAD, EVENT = "blank", "bad", "event"


def classify_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``payload`` (the parsed object, Variant) and ``line_kind``."""
    stripped = strip_bom_and_space(F.col(text_col))
    withpayload = settle(df.withColumn("_stripped", stripped)
                         .withColumn("payload", json_record(F.col("_stripped"))))
    return (withpayload
            .withColumn("line_kind",
                        F.when(F.col("_stripped") == "", F.lit(BLANK))
                        .when(F.col("payload").isNull(), F.lit(BAD))
                        .otherwise(F.lit(EVENT)))
            .drop("_stripped"))


def bad_lines(scan: DataFrame) -> DataFrame:
    """Scanned log lines that are neither blank nor one JSON object, with lineage."""
    return (classify_lines(scan, "value").where(F.col("line_kind") == BAD)
            .select("source_file", "source_line", "value"))


PROCESS_FIELDS = ["timestamp", "pid", "sys_executable", "sys_prefix", "packages"]


def _with_members(parsed: DataFrame, names: list[str]) -> DataFrame:
    """``parsed`` with the members ``names`` of its payload as struct ``payload``: the object is walked once."""
    return settle(parsed.withColumn("payload", members(F.col("payload"), names)))


def _payload_fields(payload: Column) -> dict[str, Column]:
    return {
        "timestamp": as_scalar_text(payload["timestamp"]),
        "pid": as_whole_number(payload["pid"], "bigint"),
        "sys_executable": as_json_string(payload["sys_executable"]),
        "sys_prefix": as_json_string(payload["sys_prefix"]),
        "packages": as_string_array(payload["packages"]),
    }


def flatten_log_events(scan: DataFrame) -> DataFrame:
    """One flat event per parsed line of a scanned log tree (repeats kept).

    The environment always comes from the path.  The user is the payload's
    ``user`` when truthy (non-strings as their JSON text), else the user
    folder.  Other fields are read as :func:`read_flat_events` reads them.
    """
    parsed = _with_members(classify_lines(scan, "value").where(F.col("line_kind") == EVENT), ["user", *PROCESS_FIELDS])
    p = F.col("payload")
    user = p["user"]
    f = _payload_fields(p)
    return parsed.select(
        "env_name",
        F.when(is_truthy(user), json_text_or_string(user)).otherwise(F.col("path_user")).alias("user_id"),
        f["timestamp"].alias("timestamp"),
        f["pid"].alias("pid"),
        f["sys_executable"].alias("sys_executable"),
        f["sys_prefix"].alias("sys_prefix"),
        f["packages"].alias("packages"),
        "source_file",
        "source_line",
    )


def flat_fields(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Flat-event columns of classified drop lines (``payload`` as from :func:`classify_lines`)."""
    parsed = _with_members(parsed, ["env_name", "user_id", "source_file", "source_line", *PROCESS_FIELDS])
    p = F.col("payload")
    f = _payload_fields(p)
    return parsed.select(
        *keep,
        as_json_string(p["env_name"]).alias("env_name"),
        as_json_string(p["user_id"]).alias("user_id"),
        f["timestamp"].alias("timestamp"),
        f["pid"].alias("pid"),
        f["sys_executable"].alias("sys_executable"),
        f["sys_prefix"].alias("sys_prefix"),
        f["packages"].alias("packages"),
        as_json_string(p["source_file"]).alias("source_file"),
        as_whole_number(p["source_line"], "int").alias("source_line"),
    )


def read_flat_events(drop_lines: DataFrame) -> DataFrame:
    """Parse NDJSON drop lines ``(drop_file, line_no, text)`` into flat events.

    Blank and malformed lines are dropped without being counted.  String
    fields keep JSON strings only; ``pid`` and ``source_line`` whole numbers
    only; ``packages`` keeps array elements in order with non-strings null.
    """
    parsed = classify_lines(drop_lines, "text").where(F.col("line_kind") == EVENT)
    keep = [c for c in ("drop_file", "line_no", "arrived_at") if c in drop_lines.columns]
    return flat_fields(parsed, keep)
