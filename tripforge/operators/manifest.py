"""Operators on file manifests: DataFrames of (key, size, modified).

A manifest describes objects in a bucket or folder. Filtering, planning and
checking happen on the manifest, before any byte is moved, so only the files
that are needed are ever read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions.strings import (
    SOURCE_PREFIX,
    glob_to_regex,
    last_suffix,
    normalize_name,
    sequence_number,
)

# Suffixes of the objects that are landed: trip extracts and workbooks.
LANDED_SUFFIXES = (".csv", ".xlsx")

# Default include and exclude rules of the landing copy, applied in order.
DEFAULT_GLOB_RULES = (("exclude", "*"), ("include", "*.csv"), ("include", "*.xlsx"))

# Rules of the monthly sync: CSV files only.
SYNC_GLOB_RULES = (("exclude", "*"), ("include", "*.csv"))

# Sequence range of the extracts that are downloaded.
SEQUENCE_LO = 14
SEQUENCE_HI = 352

MANIFEST_DDL = "key string, size bigint, modified timestamp"


def filter_suffix(manifest: DataFrame, suffixes: Sequence[str] = LANDED_SUFFIXES) -> DataFrame:
    """Keep keys whose last suffix is exactly one of `suffixes` (case matters)."""
    return manifest.where(last_suffix(F.col("key")).isin(list(suffixes)))


def glob_decision(path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """True when the path is included: the last matching rule wins, none means include."""
    decision: Column = F.lit(True)
    for action, pattern in rules:
        if action not in ("include", "exclude"):
            raise ValueError(f"rule action must be include or exclude, not {action!r}")
        decision = F.when(path.rlike(glob_to_regex(pattern)), F.lit(action == "include")).otherwise(decision)
    return decision


def filter_globs(
    manifest: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_GLOB_RULES,
    prefix: str = SOURCE_PREFIX,
) -> DataFrame:
    """Keep keys under `prefix` whose path relative to it passes the rules."""
    under = manifest.where(F.col("key").startswith(prefix))
    relative = F.substring(F.col("key"), len(prefix) + 1, 1 << 30)
    return under.where(glob_decision(relative, rules))


def with_names(manifest: DataFrame, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Add `name`: the key with every prefix occurrence and every space removed."""
    return manifest.withColumn("name", normalize_name(F.col("key"), prefix))


def filter_nonempty(manifest: DataFrame, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Keys with a non-empty normalised name, as (key, name)."""
    return with_names(manifest, prefix).where(F.length("name") > 0).select("key", "name")


def filter_sequence_range(
    manifest: DataFrame, lo: int = SEQUENCE_LO, hi: int = SEQUENCE_HI, prefix: str = SOURCE_PREFIX
) -> DataFrame:
    """Extract names numbered lo..hi that end in `.csv`, as (key, name, seq)."""
    named = filter_nonempty(manifest, prefix).withColumn("seq", sequence_number(F.col("name")))
    return named.where(F.col("seq").between(lo, hi) & F.col("name").endswith(".csv")).select("key", "name", "seq")


def first_n_files(selected: DataFrame, n: int = 8) -> DataFrame:
    """The n smallest names in plain character order: a sample, so the limit is the point."""
    return selected.select("name").orderBy(F.col("name").asc()).limit(n)


def sequence_completeness(
    spark: SparkSession, selected: DataFrame, lo: int = SEQUENCE_LO, hi: int = SEQUENCE_HI
) -> DataFrame:
    """Numbers in lo..hi without exactly one selected file: gaps (0) and repeats (2+)."""
    counts = selected.groupBy("seq").agg(F.count(F.lit(1)).alias("files"))
    numbers = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("seq"))
    return (
        numbers.join(counts, "seq", "left")
        .select("seq", F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"))
        .where(F.col("files") != 1)
    )


def sync_plan(
    source: DataFrame,
    destination: DataFrame,
    rules: Sequence[tuple[str, str]] = SYNC_GLOB_RULES,
) -> DataFrame:
    """Source keys to copy, with the reason: missing, size differs or source newer.

    Keys are matched whole against the rules. Destination-only keys never
    appear, so nothing is ever planned for deletion.
    """
    included = source.where(glob_decision(F.col("key"), rules))
    dst = destination.select(F.col("key"), F.col("size").alias("dst_size"), F.col("modified").alias("dst_modified"))
    marked = dst.withColumn("present", F.lit(True))
    joined = included.join(marked, "key", "left")
    reason = (
        F.when(F.col("present").isNull(), F.lit("missing"))
        .when(~F.col("size").eqNullSafe(F.col("dst_size")), F.lit("size differs"))
        .when(F.col("modified") > F.col("dst_modified"), F.lit("source newer"))
    )
    return joined.select("key", "size", "modified", reason.alias("reason")).where(F.col("reason").isNotNull())


def substitute_file(manifest: DataFrame, replacements: DataFrame) -> DataFrame:
    """Point replaced keys at their prepared file and landing key.

    Returns (key, source_path, target_key, replaced) for every manifest key.
    Replacement rows for keys not in the manifest add nothing.
    """
    repl = replacements.select(
        F.col("key"), F.col("replacement_path").alias("r_path"), F.col("replacement_key").alias("r_key")
    ).withColumn("hit", F.lit(True))
    joined = manifest.select("key").join(repl, "key", "left")
    return joined.select(
        "key",
        F.coalesce(F.col("r_path"), F.col("key")).alias("source_path"),
        F.coalesce(F.col("r_key"), F.col("key")).alias("target_key"),
        F.coalesce(F.col("hit"), F.lit(False)).alias("replaced"),
    )


# A saved listing line: date, time, blanks, size, one blank, then the name.
_LISTING_LINE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +([0-9]+) (.+)$"


def parse_listing(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse saved listing lines into (key, size, modified); other lines give no row."""
    text = F.col(column)
    matched = lines.where(text.rlike(_LISTING_LINE))
    parsed = matched.select(
        F.regexp_extract(text, _LISTING_LINE, 3).alias("key"),
        F.regexp_extract(text, _LISTING_LINE, 2).try_cast("bigint").alias("size"),
        F.try_to_timestamp(F.regexp_extract(text, _LISTING_LINE, 1), F.lit("yyyy-MM-dd HH:mm:ss")).alias("modified"),
    )
    return parsed.where(F.col("modified").isNotNull())


def listing_snapshot_diff(saved: DataFrame, current: DataFrame, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Top-level objects added, removed or resized between a saved and a current listing.

    `saved` holds names relative to the prefix (a parsed listing); `current`
    holds full keys. Only names directly under the prefix are compared.
    """
    cur = (
        current.where(F.col("key").startswith(prefix))
        .select(F.substring(F.col("key"), len(prefix) + 1, 1 << 30).alias("name"), F.col("size"))
        .where((F.length("name") > 0) & ~F.col("name").contains("/"))
        .groupBy("name")
        .agg(F.max("size").alias("current_size"))
    )
    old = saved.groupBy(F.col("key").alias("name")).agg(F.max("size").alias("saved_size"))
    both = old.withColumn("in_saved", F.lit(True)).join(cur.withColumn("in_current", F.lit(True)), "name", "full")
    change = (
        F.when(F.col("in_saved").isNull(), F.lit("added"))
        .when(F.col("in_current").isNull(), F.lit("removed"))
        .when(~F.col("saved_size").eqNullSafe(F.col("current_size")), F.lit("resized"))
    )
    return both.select("name", change.alias("change"), "saved_size", "current_size").where(
        F.col("change").isNotNull()
    )


MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")


def _named_date(day: Column, month: Column, year: Column) -> Column:
    """A date from its texts; a month is named by any beginning that only one month has."""
    matches = F.filter(F.array(*map(F.lit, MONTHS)), lambda name: name.startswith(F.lower(month)))
    number = F.when(F.size(matches) == 1, F.array_position(F.array(*map(F.lit, MONTHS)), F.get(matches, F.lit(0))))
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return F.try_to_date(F.concat(full_year, F.lpad(number.cast("string"), 2, "0"), day), "yyyyMMdd")


def extract_calendar_gaps(manifest: DataFrame) -> DataFrame:
    """Runs of dates that no extract covers, between the first and the last covered date.

    An extract covers the dates from the first to the second of the two that
    end its name, as in `07Feb16-13Feb2016.csv`. The ordered window runs over
    distinct date ranges, at most one per listed file.
    """
    date = "([0-9]{2})([A-Za-z]+)([0-9]{4}|[0-9]{2})"
    part = [F.regexp_extract("key", rf"{date}-{date}\.[^./]*$", i) for i in range(1, 7)]
    ranges = filter_suffix(manifest).where(part[0] != "").select(_named_date(*part[:3]).alias("low"), _named_date(*part[3:]).alias("high"))
    before = Window.orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    reached = ranges.where("low <= high").distinct().withColumn("reached", F.max("high").over(before))
    gaps = reached.select(F.date_add("reached", 1).alias("first_day"), F.date_sub("low", 1).alias("last_day")).where("first_day <= last_day")
    return gaps.withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
