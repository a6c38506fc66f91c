"""Staged Parquet files: what they hold, whether they load whole, and loading them by exact name.

1. Footers are read on executors, by byte range, so the cost doesn't grow with the files.
2. Spark itself scans every file, skipping what is damaged, and counts rows per file. A file
   whose count differs from its footer's is incomplete. The same scan counts the values
   that Spark cannot cast to the target, so a file is accepted exactly when it loads whole.
3. Accepted files are scanned with their own columns, matched to the target by exact name.

Files with the same columns share a scan. The list of files on the Spark driver has
one entry per file, like the file index of a read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tripforge.schema import TRIP_SCHEMA, named_type_difference
from tripforge.session import cut_lineage, ship_package
from tripforge.sources.locations import as_pattern, file_system, plain_location, scanned_location

#: `columns` holds [name, Spark type, nullable, type it is read as] of each column as JSON.
FOOTER_DDL = "key string, path string, rows bigint, error string, columns string, schema_matches boolean, schema_difference string"
_UNSIGNED = {"uint8": "smallint", "uint16": "int", "uint32": "bigint", "uint64": "decimal(20,0)"}


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Within it, names match by case, and times with nanoseconds read as numbers, which `_value` converts."""
    wanted = {"spark.sql.caseSensitive": "true", "spark.sql.legacy.parquet.nanosAsLong": "true"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _spark_types(field, physical: str | None) -> tuple[str, str | None]:
    """Spark's type of a stored column and the type to read it as, None where Spark can't read it."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_type

    kind = field.type.value_type if pa.types.is_dictionary(field.type) else field.type
    if str(kind) in _UNSIGNED:
        return (_UNSIGNED[str(kind)],) * 2
    if physical == "INT96":
        return "timestamp", "timestamp"
    if pa.types.is_timestamp(kind):
        name = "timestamp" if kind.tz is not None else "timestamp_ntz"
        return name, "bigint" if kind.unit == "ns" else name
    try:
        name = from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except Exception:
        return str(kind), None
    return name, None if "interval" in name or "time(" in name or "[ns" in str(kind) else name


def _footer(path: str) -> tuple[int, str | None, list]:
    """Rows, error and columns of a file; only the end of the file is read."""
    import pyarrow.parquet as pq

    try:
        filesystem, inner = file_system(path)
        with filesystem.open_input_file(inner) as source:
            file = pq.ParquetFile(source)
            # Column chunks are listed by leaf, so only flat columns are looked up.
            flat = {leaf.path: leaf.physical_type for leaf in (file.schema.column(i) for i in range(len(file.schema)))}
            columns = []
            for field in file.schema_arrow:
                kind, read_as = _spark_types(field, flat.get(field.name))
                columns.append([field.name, kind, field.nullable, read_as])
            return file.metadata.num_rows, None, columns
    except Exception as error:
        return 0, f"not readable Parquet: {error}", []


def read_footers(spark: SparkSession, files: DataFrame, expected: StructType = TRIP_SCHEMA) -> DataFrame:
    """Rows and columns of each staged file (key, path), and whether they equal `expected`.

    Names, order, types and nullability count; values are not looked at. A file that
    isn't Parquet has an error and no columns.
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, path in zip(batch["key"], batch["path"]):
                rows, error, columns = _footer(path)
                difference = named_type_difference([column[:3] for column in columns], expected) if columns else "not a Parquet file"
                out.append((key, plain_location(path), rows, error, json.dumps(columns), difference is None, difference))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in FOOTER_DDL.split(", ")])

    return files.select("key", "path").repartition(spark.sparkContext.defaultParallelism, "key").mapInPandas(read, FOOTER_DDL)


def _name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _value(name: str, kind: str, read_as: str) -> Column:
    """A stored column as Spark's type of it."""
    value = F.col(_name(name))
    if kind.startswith("timestamp") and read_as == "bigint":
        return F.timestamp_micros(F.floor(value / 1000)).cast(kind)
    return value


def _castable(spark: SparkSession, kind: str, target: str) -> bool:
    """Whether Spark has a cast between two types at all."""
    try:
        return bool(spark.range(0).select(F.lit(None).cast(kind).try_cast(target)).schema)
    except AnalysisException:
        return False


def _groups(files: list[tuple[str, str]]) -> list[tuple[list, list[str]]]:
    """Columns and paths of the files that share them, from (path, columns as JSON)."""
    groups: dict[str, list[str]] = {}
    for path, columns in files:
        groups.setdefault(columns, []).append(path)
    return [(json.loads(columns), paths) for columns, paths in sorted(groups.items())]


def _scan(spark: SparkSession, columns: list, paths: list[str], skip_damage: bool = False) -> DataFrame:
    """A scan of files with the given columns; those that Spark can't read stay out."""
    # A column that no file holds gives the rows of files without any readable column.
    schema = ", ".join(f"{_name(name)} {read_as}" for name, _, _, read_as in columns if read_as) or "`no column` int"
    return spark.read.schema(schema).option("ignoreCorruptFiles", str(skip_damage).lower()).parquet(*map(as_pattern, paths))


def _checked(spark: SparkSession, files: list[tuple[str, str]], target: StructType | None, whole: bool) -> DataFrame:
    """(path, decoded, checksum, uncast) of every file of which a row decodes.

    `uncast` names the columns with values that Spark can't cast to `target`. With `whole`,
    all columns are decoded, otherwise only those whose values have to be cast.
    """
    wanted = {field.name: field.dataType.simpleString() for field in target.fields} if target is not None else {}
    checks = []
    for columns, paths in _groups(files):
        casts = [column for column in columns if column[0] in wanted and column[1] != wanted[column[0]]]
        if not whole and not casts:
            continue
        failures = []
        for name, kind, _, read_as in casts:
            target_kind = wanted[name]
            if read_as is None:
                failures.append(F.lit(f"{name} ({kind}, which Spark does not read)"))
                continue
            value = _value(name, kind, read_as)
            cast = value.try_cast(target_kind) if _castable(spark, kind, target_kind) else F.lit(None)
            failures.append(F.when(F.count_if(value.isNotNull() & cast.isNull()) > 0, f"{name} ({kind} to {target_kind})"))
        # Maps have no hash of their own.
        hashed = [F.to_json(F.struct(_name(name))) if "map<" in kind else F.col(_name(name)) for name, kind, _, read_as in columns if read_as and whole]
        rows = _scan(spark, columns if whole else casts, paths, skip_damage=True).withColumn("scanned", scanned_location("_metadata.file_path"))
        checks.append(rows.groupBy("scanned").agg(
            F.count("*").alias("decoded"), F.bit_xor(F.xxhash64(*hashed) if hashed else F.lit(0).cast("long")).alias("checksum"), F.concat_ws(", ", *failures).alias("uncast")))
    if not checks:
        return spark.createDataFrame([], "scanned string, decoded long, checksum long, uncast string")
    return reduce(DataFrame.unionByName, checks)


def _listed(files: DataFrame) -> list[tuple[str, str]]:
    return [tuple(row) for row in files.where("columns != '[]'").select("path", "columns").distinct().collect()]


def _with_checks(files: DataFrame, checks: DataFrame) -> DataFrame:
    return files.join(checks, F.col("path") == F.col("scanned"), "left").drop("scanned")


def validate_files(spark: SparkSession, files: DataFrame, status_path: str, target: StructType | None = TRIP_SCHEMA) -> DataFrame:
    """Whether each staged file (key, path) loads whole: `status` `loaded`, or `skipped` with the `error`.

    A file is skipped if a part of it doesn't decode, or if Spark can't cast a value of a
    column that `target` has by exact name. Without a `target`, the columns that the files
    hold decide, as `merged_columns` gives them. Types that Spark doesn't read count only if
    the target has the column. `decodes` tells whether a file does so to its end, and
    `checksum` sums up the decoded values, whatever their order. The result, with all columns
    of `read_footers`, is written once to `status_path`.
    """
    footers = cut_lineage(read_footers(spark, files, target if target is not None else TRIP_SCHEMA))
    decoded = F.coalesce("decoded", F.lit(0))
    incomplete = F.when(decoded != F.col("rows"), F.format_string("only %d of %d rows decode", decoded, "rows"))
    with exact_names(spark):
        scanned = _with_checks(footers, _checked(spark, _listed(footers), target, whole=True))
        checked = cut_lineage(scanned.withColumn("error", F.coalesce("error", incomplete)).withColumn("decodes", F.col("error").isNull()))
        if target is None:
            complete = checked.where("decodes")
            casts = _checked(spark, _listed(complete), column_types(merged_columns(complete)), whole=False)
            checked = _with_checks(checked.drop("uncast"), casts.select("scanned", "uncast"))
        checked = checked.withColumn("error", F.coalesce("error", F.when(F.col("uncast") != "", F.concat(F.lit("values do not cast in "), "uncast"))))
        status = F.when(F.col("error").isNull(), "loaded").otherwise("skipped")
        checked.select(
            "key", "path", status.alias("status"), F.when(F.col("error").isNull(), F.col("rows")).otherwise(0).alias("rows"), "error",
            "columns", "decodes", "checksum", "schema_matches", "schema_difference",
        ).write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def merged_columns(files: DataFrame) -> DataFrame:
    """(column_name, type, order_id, files): one column list for files whose columns differ.

    `files` has key and columns, as `read_footers` gives them. Columns stand in the order
    in which they first appear, files taken by key. Where types differ, text gives way to
    any other type, int to bigint and both to double; any other mix gives string. Names
    that differ only in case are two columns. `files` counts the files with the column.
    """
    columns = files.select("key", F.posexplode(F.from_json("columns", "array<array<string>>")).alias("place", "column"))
    grouped = columns.groupBy(F.col("column")[0].alias("column_name")).agg(
        F.min(F.struct("key", "place")).alias("first"), F.array_remove(F.collect_set(F.col("column")[1]), "string").alias("types"), F.count("*").alias("files"))
    within = lambda *names: F.size(F.array_except("types", F.array(*map(F.lit, names)))) == 0
    merged = (
        F.when(F.size("types") == 0, "string").when(F.size("types") == 1, F.col("types")[0])
        .when(within("int", "bigint"), "bigint").when(within("int", "bigint", "double"), "double").otherwise("string")
    )
    # One row for each column, so that one task can number them.
    place = F.row_number().over(Window.orderBy("first")) - 1
    return grouped.select("column_name", merged.alias("type"), place.alias("order_id"), "files")


def column_types(columns: DataFrame) -> StructType:
    """The schema that rows of column_name, type and order_id describe."""
    rows = columns.orderBy("order_id").select("column_name", "type").collect()
    return StructType([StructField(name, DataType.fromDDL(kind)) for name, kind in rows])


def load_accepted(spark: SparkSession, status: DataFrame, target: StructType = TRIP_SCHEMA) -> DataFrame:
    """The rows of the `loaded` files of a status table, matched to `target` by exact column name.

    Read it within `exact_names`. Columns that a file lacks are null; other columns of it aren't read.
    """
    frames = []
    for columns, paths in _groups(_listed(status.where("status = 'loaded'"))):
        held = {column[0]: column for column in columns if column[3]}
        used = [held[field.name] for field in target.fields if field.name in held]
        values = {name: _value(name, kind, read_as) for name, kind, _, read_as in used}
        frames.append(_scan(spark, used, paths).select(
            *[values.get(field.name, F.lit(None)).try_cast(field.dataType).alias(field.name) for field in target.fields]))
    return reduce(DataFrame.unionAll, frames) if frames else spark.createDataFrame([], target)
