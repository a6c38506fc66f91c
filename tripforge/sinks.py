"""Writers: Parquet with safe replacement, day-first CSV, plain text lines."""

from __future__ import annotations

import os
import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripforge.schema import TRIP_SCHEMA, assert_schema
from tripforge.session import checkpoint_folder, shared_folder
from tripforge.sources.csv import CSV_OPTIONS

# Time format of written extracts: day first, with seconds.
DAY_FIRST_WRITE_FORMAT = "dd/MM/yyyy HH:mm:ss"
#: Rows of a file that is gathered with others into one partition.
GATHERED_ROWS = 100_000
#: Rows of a CSV file, unless the number of files is given: about 60 MB of trips.
CSV_ROWS = 500_000


class OverlappingPaths(ValueError):
    """Raised when an output folder lies inside an input folder, or the reverse."""


def _normalised(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return "file://" + os.path.normpath(os.path.abspath(parsed.path if parsed.scheme else path))
    return f"{parsed.scheme}://{parsed.netloc}" + os.path.normpath(parsed.path or "/")


def refuse_overlap(output_path: str, input_paths: str | list[str]) -> None:
    """Raise unless the output folder and every input folder are disjoint."""
    out = _normalised(output_path).rstrip("/") + "/"
    for p in [input_paths] if isinstance(input_paths, str) else input_paths:
        inp = _normalised(p).rstrip("/") + "/"
        if out.startswith(inp) or inp.startswith(out):
            raise OverlappingPaths(f"output {output_path!r} overlaps input {p!r}")


def repartition_n(df: DataFrame, n: int | None) -> DataFrame:
    """Spread rows over exactly n partitions, or leave them as they are.

    With few partitions each one reads a large share of all rows, and rows take several
    times more bytes in a shuffle than in Parquet. So when there are fewer partitions than
    cores, all tasks first write the rows to the session's checkpoint folder, and every
    partition reads its share of these files. They can go once the job has ended. Few rows,
    and those of a session without that folder, are dealt round robin.
    """
    spark = df.sparkSession
    if n is None:
        return df
    cores = spark.sparkContext.defaultParallelism
    if n >= cores or not checkpoint_folder(spark):
        return df.repartition(n)
    folder = shared_folder(spark, "gathered")
    df.write.option("compression", "zstd").option("maxRecordsPerFile", GATHERED_ROWS).parquet(folder)
    gathered = spark.read.schema(df.schema).parquet(folder)
    # With a file for every core Spark splits none, so that each partition gets rows.
    even = len(gathered.inputFiles()) >= cores and gathered.rdd.getNumPartitions() >= n
    return gathered.coalesce(n) if even else gathered.repartition(n)


def write_parquet_replacing(
    df: DataFrame,
    path: str,
    num_files: int | None = None,
    expected: StructType | None = TRIP_SCHEMA,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the Parquet dataset at `path` so that no file of the old version remains in it.

    Rows are written once, to a spare folder beside `path`; whatever fails until then
    leaves the old version as it was. Then the two folders change places by renaming. The
    old version stays in the spare folder, as a way back, until the next replacement
    writes over it. If a job is killed during the switch, `finish_replacement`
    completes it, which every replacement and `read_replaced` do first. Renaming a folder
    must be one step on the file system; on object stores, serve versions by a marker
    instead. `num_files` fixes the file count.
    """
    if expected is not None:
        assert_schema(df, expected)
    spark = df.sparkSession
    finish_replacement(spark, path)
    folder, spare, leaving = _places(path)
    writer = repartition_n(df, num_files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(spare)
    if _exists(spark, folder):
        _rename(spark, folder, leaving)
        finish_replacement(spark, path)
    else:
        _rename(spark, spare, folder)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a switch to a new version that was cut short; without one, nothing changes.

    A folder on its way out shows that the new version was whole, so the switch goes on.
    """
    folder, spare, leaving = _places(path)
    if _exists(spark, leaving):
        if not _exists(spark, folder):
            _rename(spark, spare, folder)
        _rename(spark, leaving, spare)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The dataset that `write_parquet_replacing` keeps at `path`, also after a job was killed."""
    finish_replacement(spark, path)
    return spark.read.parquet(path)


def _places(path: str) -> tuple[str, str, str]:
    """A dataset's folder, the spare one beside it, and the name of an old version on its way there."""
    folder = path.rstrip("/")
    parent, name = posixpath.split(folder)
    beside = posixpath.join(parent, f"_{name}")
    return folder, f"{beside}.spare", f"{beside}.leaving"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _exists(spark: SparkSession, folder: str) -> bool:
    system, path = _file_system(spark, folder)
    return system.exists(path)


def _rename(spark: SparkSession, folder: str, new: str) -> None:
    system, path = _file_system(spark, folder)
    if not system.rename(path, spark._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"{folder} could not be renamed to {new}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written, on any file system that Spark reaches."""
    system, path = _file_system(spark, folder)
    system.delete(path, True)


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write headed CSV: quoted when needed, quotes doubled, NULL as an empty cell.

    Times are written day first with seconds, so the conversion job reads them
    back to the same values. Names may hold line breaks, so that a reader takes a file as
    a whole; without `num_files`, a file therefore ends after `CSV_ROWS` rows.
    """
    dialect = {k: v for k, v in CSV_OPTIONS.items() if k in ("header", "sep", "quote", "escape", "encoding")}
    (
        repartition_n(df, num_files)
        .write.mode("overwrite")
        .options(**dialect)
        .option("maxRecordsPerFile", CSV_ROWS if num_files is None else 0)
        # The writer trims blanks around values unless told not to; names keep theirs.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", DAY_FIRST_WRITE_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def write_text(df: DataFrame, column: str, path: str) -> None:
    """One value per line, no header, no quoting."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)
