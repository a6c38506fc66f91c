"""Incremental ingest with Structured Streaming.

The file stream source remembers, in its checkpoint, which files it has read,
so each run with `availableNow` processes exactly the files that arrived
since the last run and then stops; a restart after a failure resumes from
the last committed batch without loss or repeats. No watermark is used:
extracts can hold trips hired weeks before the file's week, and they must
still count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge import session
from tripforge.operators.typing import DateParser, type_trips
from tripforge.schema import DURATION, RAW_SCHEMA, START_DATE, TRIP_SCHEMA, assert_schema
from tripforge.sinks import write_parquet_replacing
from tripforge.sources.csv import CSV_OPTIONS


# Extract files taken per micro-batch when catching up on a backlog.
DEFAULT_FILES_PER_BATCH = 100

# A file is read however old it is; Spark would skip those a week older than the newest.
ANY_AGE = "36500d"


def stream_extracts(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw extract lines, with the fixed raw schema (no inference)."""
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("maxFileAge", ANY_AGE)
        .option("recursiveFileLookup", "true")
        .schema(RAW_SCHEMA)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(input_dir)


def incremental_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    date_parser: DateParser | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Type every newly arrived extract file once and append it to the Parquet sink.

    Runs until the files available now are processed, then stops. A large
    backlog is taken in micro-batches of at most `max_files_per_trigger`
    files, each committed to the checkpoint, so a failure repeats one batch
    at most. The output folder must be separate from the batch rebuild's,
    because the file sink keeps its own commit log in it. Returns a read of
    the sink.
    """
    session.prepare(spark)
    raw = stream_extracts(spark, input_dir, max_files_per_trigger)
    typed = assert_schema(type_trips(raw, date_parser=date_parser), TRIP_SCHEMA)
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_dir)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(TRIP_SCHEMA).parquet(output_dir)


def streaming_monthly_usage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Keep trips and riding time per month of hire up to date as extract files arrive.

    The running aggregate lives in the state store of the checkpoint; after
    each micro-batch the full table (one row per month) replaces the output,
    which makes a replayed batch harmless. No watermark, so late lines still
    count in their own month. Returns a read of the output, which is empty
    while no file has arrived.
    """
    session.prepare(spark)
    trips = type_trips(stream_extracts(spark, input_dir, max_files_per_trigger))
    monthly = (
        trips.where(F.col(f"`{START_DATE}`").isNotNull())
        .groupBy(F.trunc(F.col(f"`{START_DATE}`"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col(f"`{DURATION}`")).alias("total_duration"))
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        write_parquet_replacing(batch, output_dir, expected=None)

    query = (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    try:
        return spark.read.schema(monthly.schema).parquet(output_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], monthly.schema)
