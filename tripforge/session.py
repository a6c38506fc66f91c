"""Session settings the jobs rely on, and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the trip jobs need.

    Trip times are wall-clock values without a zone, so the session zone is
    UTC and no value shifts between parsing, writing and reading. Parquet
    timestamps are written as INT64 microseconds so that time filters can skip
    row groups (INT96 carries no statistics Spark uses).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of `spark`.

    Jobs that decode files in `mapInPandas` call functions of this package on
    executors. The package is zipped once per application and added with
    `addPyFile`, the standard way to ship pure-Python code to executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package_dir)
        handle, archive = tempfile.mkstemp(prefix="tripforge-", suffix=".zip")
        os.close(handle)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        sc.addPyFile(archive)
        _shipped.add(app)


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if the session sets one."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the session's checkpoint folder.

    On a cluster `spark.checkpoint.dir` must name a folder that all executors
    reach. A local session without one gets a temporary folder.
    """
    root = checkpoint_folder(spark)
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tripforge-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the session's checkpoint folder when one is set.

    Used for small intermediate tables that a plan refers to several times,
    so later stages read the written rows instead of re-planning (and
    possibly recomputing) their whole lineage. Without a checkpoint folder
    the DataFrame is returned unchanged, which gives the same result.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
