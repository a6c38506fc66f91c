"""Serving-table jobs: bind a stage, describe its files, create the table, load it.

The serving table is rebuilt on every run, so a rerun gives the same rows rather
than twice as many. Catalog tables are external: their data lives at a location
the caller chooses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tripforge import session
from tripforge.functions.json import ordered_array_json
from tripforge.schema import TRIP_SCHEMA
from tripforge.sources.listing import list_files
from tripforge.sources.locations import as_pattern
from tripforge.sources.staged import column_types, exact_names, load_accepted, merged_columns, read_footers, validate_files

SERVING_TABLE = "rented_cycles_usage"
STAGE_VIEW = "staged_trip_files"
DESCRIPTION_DDL = "column_name string, type string, nullable boolean, order_id int"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_parquet_stage(
    spark: SparkSession, name: str, location: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Bind (or rebind) `name` to the Parquet data at `location`; no data is copied.

    `location` is a folder, or a list of files. For files of different layout,
    `schema` names the columns to read.
    """
    if isinstance(location, str):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path {_literal(location)})")
    else:
        (spark.read if schema is None else spark.read.schema(schema)).parquet(*location).createOrReplaceTempView(name)
    return spark.table(name)


def describe_parquet(spark: SparkSession, location: str) -> DataFrame:
    """One row per column of the Parquet files below `location`: name, type, nullable, position.

    Executors read the files' footers, and `merged_columns` gives one list where they
    differ. Hidden files don't count; columns that stand only in folder names neither.
    """
    name = F.substring_index("key", "/", -1)
    listed = list_files(spark, location).where(name.endswith(".parquet") & ~name.startswith("_") & ~name.startswith("."))
    files = listed.select("key", F.concat(F.lit(location.rstrip("/") + "/"), "key").alias("path"))
    return merged_columns(read_footers(spark, files)).select("column_name", "type", F.lit(True).alias("nullable"), "order_id")


def template_json(description: DataFrame) -> DataFrame:
    """The column description folded into one JSON array ordered by position."""
    return ordered_array_json(description.select("column_name", "type", "nullable", "order_id"), "order_id")


def schema_from_description(description: DataFrame) -> StructType:
    """Rebuild a schema from description rows (one per column, bounded by the column count)."""
    rows = description.orderBy("order_id").collect()
    return StructType(
        [StructField(r["column_name"], DataType.fromDDL(r["type"]), bool(r["nullable"])) for r in rows]
    )


def create_table_from_template(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> DataFrame:
    """Create or replace an empty external table with `schema`, columns in order.

    The default session catalog has no `CREATE OR REPLACE` for file tables, so
    the old table is dropped and an empty one written in its place.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    spark.createDataFrame([], schema).write.mode("overwrite").option("path", location).saveAsTable(table)
    return table_columns(spark, table)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """The catalog's columns of `table`: name, Spark SQL type name and 0-based position."""
    cols = spark.catalog.listColumns(table)
    rows = [(c.name, c.dataType, i) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int")


def filled_columns(spark: SparkSession, table: str) -> DataFrame:
    """The columns of a catalog table with their non-null values: column_name, type, order_id, filled."""
    with exact_names(spark):
        rows = spark.table(table)
        counts = rows.agg(*[F.count(F.col(f"`{name}`")).alias(str(place)) for place, name in enumerate(rows.columns)]).first()
        found = [(field.name, field.dataType.simpleString(), place, counts[place]) for place, field in enumerate(rows.schema.fields)]
    return spark.createDataFrame(found, "column_name string, type string, order_id int, filled long")


def file_schema_checks(footers: DataFrame) -> DataFrame:
    """Per staged file: whether its schema equals the contract, and the first difference."""
    return footers.select(
        "key", F.col("schema_matches").alias("matches"), F.col("schema_difference").alias("difference")
    )


def column_matches(footers: DataFrame, target: StructType = TRIP_SCHEMA) -> DataFrame:
    """Per readable staged file and target column: the file column with the same exact name.

    Names compare exactly (case and blanks matter); file columns without a
    target appear nowhere.
    """
    names = F.transform(F.from_json("columns", "array<array<string>>"), lambda pair: pair[0])
    targets = F.array(*[F.lit(f.name) for f in target.fields])
    pairs = F.transform(
        targets,
        lambda t: F.struct(
            t.alias("target_column"), F.when(F.array_contains(names, t), t).alias("source_column")
        ),
    )
    readable = footers.where(F.col("columns") != "[]")
    return readable.select("key", F.inline(pairs))


def load_serving_table(
    spark: SparkSession,
    files: DataFrame,
    status_path: str,
    table_location: str,
    table: str = SERVING_TABLE,
    target: StructType | None = TRIP_SCHEMA,
    stage: str = STAGE_VIEW,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the serving table from staged files (key, path); returns (per-file status, table).

    Every file is checked, and the status (key, status, rows, error) is written to
    `status_path`; the columns of the files that decode are written beside it. The stage
    name is bound to the accepted files. An empty table is made from `target`, or from the
    columns found if there is none, and filled by exact column name in a new folder
    below `table_location`. Only then does it take the serving table's place, so readers
    never meet a missing or empty table. A rerun gives the same rows. Folders of earlier
    loads stay.
    """
    session.prepare(spark)
    status = validate_files(spark, files, status_path, target)
    accepted = status.where(F.col("status") == "loaded")
    columns_path = f"{status_path.rstrip('/')}-columns"
    merged_columns(status.where("decodes")).write.mode("overwrite").parquet(columns_path)
    target = target if target is not None else column_types(spark.read.parquet(columns_path))
    # Names match exactly: a file may hold one name in two spellings.
    with exact_names(spark):
        paths = [as_pattern(row.path) for row in accepted.select("path").collect()]
        if paths:
            bind_parquet_stage(spark, stage, paths, target)
        filled = f"{table}__filled"
        create_table_from_template(spark, filled, target, f"{table_location.rstrip('/')}/load-{uuid.uuid4().hex}")
        load_accepted(spark, status, target).write.insertInto(filled)
        serve_table(spark, table, filled)
        return status, spark.table(table)


def serve_table(spark: SparkSession, table: str, filled: str) -> None:
    """Let the external table `filled` take the place of `table`.

    With equal columns, `table` moves to the new location in one step of the catalog, and
    readers see the old rows or the new ones. With other columns it is renamed out of the
    way first, to `<table>__before`. No file is moved or removed.
    """
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.table(filled).schema:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{filled}`").where("col_name = 'Location'")
        spark.sql(f"ALTER TABLE `{table}` SET LOCATION {_literal(rows.first().data_type)}")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE `{filled}`")
        return
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE IF EXISTS `{table}__before`")
        spark.sql(f"ALTER TABLE `{table}` RENAME TO `{table}__before`")
    spark.sql(f"ALTER TABLE `{filled}` RENAME TO `{table}`")
