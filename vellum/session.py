"""Session helpers: a UTC session, the shared folder and bounded broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Size up to which a file-level frame (one row per landed object) is broadcast to
# the row-level side.  Above it the join falls back to a shuffle join, where
# adaptive execution splits the hot file's partition.
DEFAULT_BROADCAST_BYTES = 64 << 20
BROADCAST_BYTES_CONF = "vellum.broadcast.maxBytes"


def build_session(app: str = "vellum", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session configured for the library (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps in the intake are UTC; pin the session zone so parsing agrees."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or write intermediate tables put them here.  The
    setting is read from the session and never invented: a cluster names it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # setCheckpointDir adds a per-application folder; write beside it.
        return os.path.dirname(ctx_dir.rstrip("/"))
    raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"vellum-{name}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, so that every
    reader sees the same rows (ids that depend on the placement of rows, say)."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure is raised: a table that can't be read isn't an empty one.
    """
    try:
        return spark.read.options(**({"basePath": base_path} if base_path else {})).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
