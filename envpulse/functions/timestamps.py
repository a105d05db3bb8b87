"""ISO 8601 timestamps as Python 3.11's ``datetime.fromisoformat`` reads them.

Accepted after stripping and replacing every ``Z`` by ``+00:00``:

- a date ``YYYY-MM-DD``, ``YYYYMMDD`` or week date ``YYYY-Www[-D]``;
- optionally any one separator character and a time ``hh``, ``hh:mm``,
  ``hh:mm:ss``, ``hhmm`` or ``hhmmss``, seconds optionally followed by a
  ``.`` or ``,`` fraction;
- then optionally an offset ``±hh``, ``±hh:mm``, ``±hhmm`` or ``±hh:mm:ss``
  below 24 hours.  No offset means UTC.

Fields must exist (no Feb 30, hour 24 or second 60).  Spark's own timestamp
cast accepts forms Python rejects (``2024-01``) and rejects forms Python
accepts (``20240101``), so the text is matched with one anchored pattern and
the instant is computed with integer arithmetic, entirely inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.functions.text import py_strip
from envpulse.operators.ordering import settle

_DATE = r"(\d{4})(?:-(\d{2})-(\d{2})|(\d{2})(\d{2})|-W(\d{2})(?:-(\d))?)"
_TIME = r"(\d{2})(?::(\d{2})(?::(\d{2})(?:[.,]\d+)?)?|(\d{2})(?:(\d{2})(?:[.,]\d+)?)?)?"
_OFFSET = r"([+-])(\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2}))?"
ISO_PATTERN = rf"(?s)^{_DATE}(?:.{_TIME}(?:{_OFFSET})?)?$"

# Capture-group numbers in ISO_PATTERN.
_G = dict(year=1, ext_month=2, ext_day=3, bas_month=4, bas_day=5, week=6, weekday=7,
          hour=8, ext_min=9, ext_sec=10, bas_min=11, bas_sec=12,
          sign=13, off_h=14, off_ext_m=15, off_ext_s=16, off_bas_m=17)


def normalise_timestamp_text(raw: Column) -> Column:
    """Strip white space and turn every ``Z`` into ``+00:00``."""
    return F.replace(py_strip(raw), F.lit("Z"), F.lit("+00:00"))


_N_GROUPS = max(_G.values())
# One regex pass rewrites a matching text into a \u0002 marker followed by its
# capture groups joined by \u0001 (unmatched groups become empty).  A text
# that does not match comes back unchanged and cannot start with the marker,
# since the pattern must start with a digit.
_GROUPS_TEMPLATE = "\u0002" + "\u0001".join(f"${i}" for i in range(1, _N_GROUPS + 1))


def _iso_groups(raw: Column) -> Column:
    """The captured fields of a matching text as ints (null where absent), else null."""
    rewritten = F.regexp_replace(normalise_timestamp_text(raw), ISO_PATTERN, _GROUPS_TEMPLATE)
    parts = F.split(F.substring(rewritten, 2, 1 << 30), "\u0001", -1)
    # The sign group becomes -1 or +1; every other group its number.
    ints = F.transform(parts, lambda x, i: F.when(i == _G["sign"] - 1, F.when(x == "-", -1).otherwise(1))
                       .when(x != "", x.cast("int")))
    return F.when(rewritten.startswith("\u0002"), ints)


def _div(a: Column, b: int) -> Column:
    return F.floor(a / b)


def _days_from_civil(y: Column, m: Column, d: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date (integer arithmetic)."""
    y2 = y - F.when(m <= 2, 1).otherwise(0)
    era = _div(y2, 400)
    yoe = y2 - era * 400
    doy = _div(153 * ((m + 9) % 12) + 2, 5) + d - 1
    doe = yoe * 365 + _div(yoe, 4) - _div(yoe, 100) + doy
    return era * 146097 + doe - 719468


def _iso_weeks_in_year(y: Column) -> Column:
    def p(year):
        return F.pmod(year + _div(year, 4) - _div(year, 100) + _div(year, 400), F.lit(7))
    return F.when((p(y) == 4) | (p(y - 1) == 3), 53).otherwise(52)


def _day_from_groups(ints: Column) -> Column:
    def g(name: str) -> Column:
        return F.get(ints, _G[name] - 1)

    year = g("year")
    ext = g("ext_month").isNotNull()
    month = F.coalesce(g("ext_month"), g("bas_month"))
    dom = F.when(ext, g("ext_day")).otherwise(g("bas_day"))
    week = g("week")
    weekday = F.coalesce(g("weekday"), F.lit(1))

    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (F.when(month.isin(4, 6, 9, 11), 30)
                     .when(month == 2, F.when(leap, 29).otherwise(28)).otherwise(31))
    calendar_ok = month.between(1, 12) & dom.between(1, days_in_month)
    jan4 = _days_from_civil(year, F.lit(1), F.lit(4))
    week_days = jan4 - F.pmod(jan4 + 3, F.lit(7)) + (week - 1) * 7 + (weekday - 1)
    week_ok = week.between(1, _iso_weeks_in_year(year)) & weekday.between(1, 7)
    days = (F.when(month.isNotNull() & calendar_ok, _days_from_civil(year, month, dom))
            .when(week.isNotNull() & week_ok, week_days))

    hour = F.coalesce(g("hour"), F.lit(0))
    minute = F.coalesce(g("ext_min"), g("bas_min"), F.lit(0))
    second = F.coalesce(g("ext_sec"), g("bas_sec"), F.lit(0))
    sign = g("sign")
    offset = (F.coalesce(g("off_h"), F.lit(0)) * 3600
              + F.coalesce(g("off_ext_m"), g("off_bas_m"), F.lit(0)) * 60
              + F.coalesce(g("off_ext_s"), F.lit(0)))
    seconds = days.cast("long") * 86400 + hour * 3600 + minute * 60 + second - sign * offset
    ok = ((year >= 1) & days.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
          & (offset < 86400))
    return F.when(ints.isNotNull() & ok, F.date_from_unix_date(_div(seconds, 86400).cast("int")))


# The usual forms: seconds given, and no offset or a plain one.  All of these have a valid time of day.
_USUAL = r"^[1-9]\d{3}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_IN_UTC = _USUAL + r"(Z|\+00:00)?\z"
_WITH_OFFSET = _USUAL + r"[+-](0\d|1[0-7]):[0-5]\d\z"


def with_utc_day(df: DataFrame, src: str, out: str = "day") -> DataFrame:
    """Add ``out``: the UTC date of the ISO timestamp text in ``src`` (null when invalid).

    The regex runs once per row in its own projection, which turns the
    captures into an int array; the next one does integer date arithmetic on
    it (no date formatter or calendar object per row).  Texts in a usual form
    skip both: their day is a cast away.
    """
    usual, tmp, text = f"_{out}_usual", f"_{out}_iso_parts", F.col(src)
    instant = F.unix_micros(text.try_cast("timestamp"))
    day = (F.when(text.rlike(_IN_UTC), F.struct(F.substring(text, 1, 10).try_cast("date").alias("day")))
           .when(text.rlike(_WITH_OFFSET), F.struct(F.date_from_unix_date(_div(instant, 86_400_000_000).cast("int")).alias("day"))))
    return (settle(df.withColumn(usual, day))
            .withColumn(tmp, F.when(F.col(usual).isNull(), _iso_groups(text)))
            .withColumn(out, F.when(F.col(usual).isNotNull(), F.col(usual)["day"]).otherwise(_day_from_groups(F.col(tmp))))
            .drop(usual, tmp))


def utc_day(raw: Column) -> Column:
    """Column form of :func:`with_utc_day` (one expression; prefer the DataFrame form)."""
    return _day_from_groups(_iso_groups(raw))


def timestamp_problem(raw: Column, day: Column) -> Column:
    """``no_timestamp`` for null or blank text, ``bad_timestamp`` when ``day`` is null."""
    return (F.when(raw.isNull() | (py_strip(raw) == ""), F.lit("no_timestamp"))
            .when(day.isNull(), F.lit("bad_timestamp")))
