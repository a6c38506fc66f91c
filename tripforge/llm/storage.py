"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripforge.session import shared_folder


def written(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to the shared folder and read back.

    Later plans read the rows instead of computing them again, also after an
    executor is lost. Parquet keeps them compressed, unlike a checkpoint.
    """
    path = shared_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
