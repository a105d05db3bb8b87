"""Session keys: SHA-256 of a canonical JSON text of day, environment and user.

The hashed text is ``{"day":"YYYY-MM-DD","env_name":E,"user_id":U}`` with
keys in that order, no spaces and UTF-8 bytes.  E and U are JSON strings as
Python's ``json.dumps`` writes them with its default ASCII escaping: ``"``,
``\\``, ``\\b``, ``\\f``, ``\\n``, ``\\r``, ``\\t`` as short escapes and every
other character outside printable ASCII (DEL included) as lower-case
``\\uXXXX``, characters beyond U+FFFF as a surrogate pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes of json.dumps, in its own order.
SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t",
                 "\b": "\\b", "\f": "\\f"}

_NEEDS_ESCAPE = '[^\\x20-\\x7e]|["\\\\]'


def _u4(code: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(code), 4, "0")))


def _escape_char(ch: Column) -> Column:
    cp = F.ascii(ch)  # the code point of the (single) character
    items = list(SHORT_ESCAPES.items())
    expr = F.when(ch == items[0][0], F.lit(items[0][1]))
    for raw, esc in items[1:]:
        expr = expr.when(ch == raw, F.lit(esc))
    high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
    low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(0x3FF)
    return (expr.when(cp.between(0x20, 0x7E), ch)
            .when(cp < 0x10000, _u4(cp))
            .otherwise(F.concat(_u4(high), _u4(low))))


def json_string_body(col: Column) -> Column:
    """The inside of a JSON string literal for ``col``, escaped as json.dumps does.

    Plain printable ASCII (the common case) passes through untouched; only
    other rows are split into code points and escaped one by one.
    """
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    return F.when(col.rlike(_NEEDS_ESCAPE), escaped).otherwise(col)


def session_key_text(day: Column, env_name: Column, user_id: Column) -> Column:
    """The canonical JSON text that names a session (UTC day, env, user)."""
    return F.concat(
        F.lit('{"day":"'), F.date_format(day, "yyyy-MM-dd"),
        F.lit('","env_name":"'), json_string_body(env_name),
        F.lit('","user_id":"'), json_string_body(user_id),
        F.lit('"}'),
    )


def session_key(day: Column, env_name: Column, user_id: Column) -> Column:
    """Lower-case hex SHA-256 of :func:`session_key_text`."""
    return F.sha2(session_key_text(day, env_name, user_id), 256)
