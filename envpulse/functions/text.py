"""Text and JSON helpers: Python-style strip and a strict JSON-object gate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Appended after the line when it is wrapped in a JSON array; a value no real
# line ends with, so "[line, sentinel]" parses to two elements only when the
# line holds exactly one JSON value.
_SENTINEL_VALUE = "\x00envpulse-end-of-line\x00"
_SENTINEL = '"\\u0000envpulse-end-of-line\\u0000"'  # the same value as JSON text


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def strip_bom_and_space(col: Column) -> Column:
    """Drop one leading byte-order mark, then strip white space."""
    return py_strip(F.regexp_replace(col, "^\\ufeff", ""))


def json_record(stripped: Column) -> Column:
    """Parse text that must be exactly one JSON object; null otherwise.

    Spark's JSON parsers stop after the first value and ignore what follows,
    so the text is parsed inside ``[text, sentinel]``: trailing junk, fused
    objects and stray brackets then break the array or move the sentinel.
    Only when the text itself holds a ``\\u0000`` escape (needed to spell
    the sentinel) is a plain ``[text]`` length check added.  NaN/Infinity
    literals, single quotes and raw control characters are rejected by the
    parser itself.

    The result is the parsed *array*; read the object's members with
    :func:`member`, which avoids copying the object out of it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), stripped, F.lit("," + _SENTINEL + "]")))
    tail = F.try_variant_get(wrapped, "$[1]", "string")
    exact_one = F.when(
        stripped.contains("\\u0000"),
        F.json_array_length(F.concat(F.lit("["), stripped, F.lit("]"))) == 1,
    ).otherwise(F.lit(True))
    ok = stripped.startswith("{") & (tail == F.lit(_SENTINEL_VALUE)) & exact_one
    return F.when(ok, wrapped)


def json_kind(v: Column) -> Column:
    """The JSON type name of a Variant value (STRING, BIGINT, OBJECT<...>, VOID...)."""
    return F.schema_of_variant(v)


def member(record: Column, name: str) -> Column:
    """A top-level member of a :func:`json_record` object, as Variant (null when absent)."""
    return F.try_variant_get(record, f"$[0].{name}", "variant")


def members(record: Column, names: list[str]) -> Column:
    """Several top-level members at once, as a struct of Variants; each is as :func:`member` gives it."""
    return F.try_variant_get(record, "$[0]", f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def as_json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


_WHOLE_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\(\\d+,0\\))$"


def as_whole_number(v: Column, type_name: str = "bigint") -> Column:
    """The value when it is a whole JSON number that fits ``type_name``, else null."""
    return F.when(json_kind(v).rlike(_WHOLE_NUMBER), F.try_variant_get(v, "$", type_name))


def as_scalar_text(v: Column) -> Column:
    """A JSON string unchanged; a number or boolean as its JSON text; else null."""
    kind = json_kind(v)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.isin("BOOLEAN", "DOUBLE", "FLOAT", "TINYINT", "SMALLINT", "INT", "BIGINT")
              | kind.startswith("DECIMAL"), F.to_json(v))
    )


def as_string_array(v: Column) -> Column:
    """A JSON array's elements, strings kept and others null; [] for non-arrays.

    Arrays holding only strings and nulls (the usual case) are cast in one
    step; only mixed arrays are checked element by element.
    """
    kind = json_kind(v)
    plain = F.try_variant_get(v, "$", "array<string>")
    mixed = F.transform(F.try_variant_get(v, "$", "array<variant>"),
                        lambda x: F.when(json_kind(x) == "STRING", F.try_variant_get(x, "$", "string")))
    arr = (F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), plain)
           .when(kind.startswith("ARRAY<"), mixed))
    return F.coalesce(arr, F.array().cast("array<string>"))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: non-empty text/array/object, non-zero, true."""
    kind = json_kind(v)
    numeric = kind.isin("DOUBLE", "FLOAT", "TINYINT", "SMALLINT", "INT", "BIGINT") | kind.startswith("DECIMAL")
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(False))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string") != "")
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(numeric, F.try_variant_get(v, "$", "double") != 0)
        .when(kind.startswith("ARRAY<") | kind.startswith("OBJECT<"),
              ~F.to_json(v).isin("[]", "{}"))
        .otherwise(F.lit(False))
    )


def json_text_or_string(v: Column) -> Column:
    """A JSON string as its text, any other value as compact JSON text."""
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
