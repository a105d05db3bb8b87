"""Package names of events: normalisation, the allowlist and its counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.packages import is_not_stdlib, spec_name, top_level_candidate, top_level_name

# The allowlist is joined by broadcast only while it is at most this long;
# spec files are hand-written, so a longer list means something is wrong,
# and the join then falls back to a shuffle.
ALLOWLIST_BROADCAST_LIMIT = 1_000_000


def parse_package_specs(spec_lines: DataFrame) -> DataFrame:
    """``(spec_file, line_no, spec_name)`` for every spec line that names a package."""
    return (spec_lines.select("spec_file", "line_no", spec_name(F.col("text")).alias("spec_name"))
            .where(F.col("spec_name").isNotNull()))


def load_allowlist(spec_lines: DataFrame, spec_files: list[str] | None = None) -> DataFrame:
    """Allowlisted top-level names ``(package_name)`` from the chosen spec files.

    Each spec name and, when hyphenated, its ``-`` -> ``_`` alias are
    normalised like imported names.  Distribution names are not mapped to
    import names.  No rows means "keep everything" downstream.
    """
    return tracked_specs(spec_lines, spec_files).select("package_name").distinct()


def tracked_specs(spec_lines: DataFrame, spec_files: list[str] | None = None) -> DataFrame:
    """``(spec_name, package_name)``: each spec and the top-level names that stand for it."""
    if spec_files is not None:
        spec_lines = spec_lines.where(F.col("spec_file").isin(spec_files))
    names = parse_package_specs(spec_lines)
    candidates = F.array_distinct(F.array(
        F.col("spec_name"),
        F.when(F.col("spec_name").contains("-"), F.replace(F.col("spec_name"), F.lit("-"), F.lit("_")))))
    return (names.select("spec_name", F.explode(candidates).alias("candidate"))
            .select("spec_name", top_level_name(F.col("candidate")).alias("package_name"))
            .where(F.col("package_name").isNotNull())
            .distinct())


def missing_spec_files(spec_lines: DataFrame, spec_files: list[str]) -> list[str]:
    """Chosen spec files that have no line at all (an error for the caller)."""
    present = {r[0] for r in spec_lines.where(F.col("spec_file").isin(spec_files))
               .select("spec_file").distinct().collect()}
    return [f for f in spec_files if f not in present]


class Allowlist:
    """An allowlist DataFrame with its size, checked once.

    An empty allowlist turns filtering off.  The size also decides whether
    the list may be broadcast.
    """

    def __init__(self, names: DataFrame | None):
        self.names = names
        self.size = 0 if names is None else names.count()

    @property
    def active(self) -> bool:
        return self.size > 0

    def _side(self) -> DataFrame:
        side = self.names.select("package_name")
        return F.broadcast(side) if self.size <= ALLOWLIST_BROADCAST_LIMIT else side

    def keep(self, df: DataFrame) -> DataFrame:
        """Rows whose ``package_name`` is allowed (all rows when inactive)."""
        return df.join(self._side(), "package_name", "left_semi") if self.active else df

    def flag(self, df: DataFrame, name: str = "allowed") -> DataFrame:
        """Add boolean ``name``: whether ``package_name`` is allowed (always true when inactive)."""
        if not self.active:
            return df.withColumn(name, F.lit(True))
        side = self._side().withColumn("_in_allowlist", F.lit(True))
        return (df.join(side, "package_name", "left")
                .withColumn(name, F.col("_in_allowlist").isNotNull()).drop("_in_allowlist"))

    def reject(self, df: DataFrame) -> DataFrame:
        """Rows whose ``package_name`` is not allowed (none when inactive)."""
        return df.join(self._side(), "package_name", "left_anti") if self.active else df.limit(0)


def normalised_names(events: DataFrame) -> DataFrame:
    """Add ``names``: normalisation candidates of the event's packages, in order.

    Repeats are kept; standard-library names are still present and are
    removed after exploding (see :func:`explode_names`).
    """
    names = F.filter(F.transform(F.col("packages"), lambda x: top_level_candidate(x)),
                     lambda x: x.isNotNull())
    return events.withColumn("names", names)


def explode_names(events: DataFrame, id_cols: list[str], distinct: bool) -> DataFrame:
    """One row per normalised name of each event (per distinct name if ``distinct``)."""
    names = normalised_names(events)
    arr = F.array_distinct("names") if distinct else F.col("names")
    keep = [*id_cols, "event_hash"] if "event_hash" in events.columns else id_cols
    return (names.select(*keep, F.explode(arr).alias("package_name"))
            .where(is_not_stdlib(F.col("package_name"))))


def package_occurrences(keyed: DataFrame, id_cols: list[str], allowlist: Allowlist) -> DataFrame:
    """Every normalised name occurrence of every event, with two flags.

    ``first_in_event`` marks the first occurrence of a name in its event's
    list and ``allowed`` the allowlist's verdict.  From this one exploded
    pass come the kept pairs (allowed first occurrences), the inserted
    count (the same rows) and the untracked count (every rejected
    occurrence, repeats included, since rejected names never enter an
    event's seen-set).
    """
    # Equal names are neighbours in the sorted list; the first of them has another name, or none, before it.
    names = (normalised_names(keyed).withColumn("package_name", F.sort_array("names"))
             .withColumn("before", F.concat(F.array(F.lit(None).cast("string")), "package_name")))
    exploded = (names.select(*id_cols, "event_hash", F.inline(F.arrays_zip("package_name", "before")))
                .where(is_not_stdlib(F.col("package_name")))
                .withColumn("first_in_event", ~F.col("before").eqNullSafe(F.col("package_name"))).drop("before"))
    return allowlist.flag(exploded)


def packages_by_session(keyed: DataFrame, allowlist: Allowlist) -> DataFrame:
    """``event_hash, day, names``: the distinct allowed names of each session, and what its events had.

    ``inserted`` counts the session's events for each allowed name.  All
    rejected occurrences are counted as ``skipped`` in one row without
    ``event_hash``.  Names are put together before rows are moved, so that a
    session's long key is moved once and not with each name.
    """
    kept = F.col("allowed")
    return (package_occurrences(keyed, ["day"], allowlist).where(F.col("first_in_event") | ~kept)
            .groupBy(F.when(kept, F.col("event_hash")).alias("event_hash"))
            .agg(F.min("day").alias("day"), F.collect_set(F.when(kept, F.col("package_name"))).alias("names"),
                 F.count_if(kept).alias("inserted"), F.count_if(~kept).alias("skipped")))


def explode_packages(keyed: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per event and distinct normalised name (duplicates in an event collapse)."""
    return explode_names(keyed, id_cols, distinct=True)


def dedupe_packages(exploded: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Distinct allowed ``(event_hash, package_name)`` pairs over all events."""
    return allowlist.keep(exploded.select("event_hash", "package_name")).distinct().select("event_hash", "package_name")


def untracked_package_counts(keyed: DataFrame, id_cols: list[str], allowlist: Allowlist) -> DataFrame:
    """Per rejected name: ``occurrences``, repeats in an event included, and the number of ``events`` holding it."""
    return (package_occurrences(keyed, id_cols, allowlist).where(~F.col("allowed")).groupBy("package_name")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first_in_event").alias("events")))
