"""Reading the Parquet tables a job starts from, by name, from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.typing import type_trips
from tripforge.schema import HEADER, from_snake, snake_name
from tripforge.session import prepare


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table of the folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_lines(lines: DataFrame) -> DataFrame:
    """Trip lines (snake_case text fields) as header-named raw text.

    An empty field is an empty CSV cell, which reads as NULL, so it becomes
    NULL here too; every other text is kept exactly.
    """
    fields = [F.nullif(F.col(snake_name(h)), F.lit("")).alias(h) for h in HEADER]
    extra = [F.col(c) for c in lines.columns if c not in {snake_name(h) for h in HEADER}]
    return lines.select(*fields, *extra)


def read_raw_lines(spark: SparkSession, tables_dir: str, as_csv_cells: bool = True) -> DataFrame:
    """The `trip_lines` table as header-named raw text plus `extract_key`.

    With `as_csv_cells` (the default), empty fields read as NULL, as empty CSV
    cells do; without it every field is the text exactly as given.
    """
    lines = read_table(spark, tables_dir, "trip_lines")
    return raw_lines(lines) if as_csv_cells else from_snake(lines)


def computed_once(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Hand on `columns` of `df` through a generator that yields each row once.

    Typing text is costly (trims, regular expressions, time parsing). A filter
    on a typed column would otherwise be pushed below the typing projection
    and inlined there, repeating the typing expressions once per condition.
    Catalyst does not push a filter on generated columns below the generator,
    so filters after this point read the values computed once per row. Only
    the listed columns are typed, which keeps column pruning.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))


def read_typed_trips(
    spark: SparkSession,
    tables_dir: str,
    keep_key: bool = False,
    columns: list[str] | None = None,
    start_stations: list[str] | None = None,
) -> DataFrame:
    """The `trip_lines` table typed exactly as the conversion job types CSV files.

    With `keep_key`, the extract file of each line stays as `extract_key`.
    With `columns`, only those typed columns are returned, each computed once
    per row (see `computed_once`), for reports that filter on them. Typing
    leaves names as they are, so `start_stations` are picked in the scan.
    """
    prepare(spark)
    keep = ("extract_key",) if keep_key else ()
    lines = read_table(spark, tables_dir, "trip_lines")
    if start_stations is not None:
        lines = lines.where(F.col("startstation_name").isin(list(start_stations)))
    typed = type_trips(raw_lines(lines), keep=keep)
    if columns is None:
        return typed
    return computed_once(typed, list(columns) + list(keep))
