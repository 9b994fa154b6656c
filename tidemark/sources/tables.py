"""Reading stored tables and preparing the session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, kept as a Parquet file or directory named ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def use_utc(spark: SparkSession) -> SparkSession:
    """Event times and row images are UTC; pin the session time zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def utc_literal(value: str | dt.datetime) -> F.Column:
    """A timestamp literal read as UTC whatever the session zone."""
    return F.lit(as_utc(value))


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """A zone-aware UTC datetime; naive text and datetimes are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cuts lineage with a copy in the session's shared checkpoint folder."""
    context, directory = df.sparkSession.sparkContext, checkpoint_dir(df.sparkSession)
    if not directory:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store intermediate results")
    if not context.getCheckpointDir():
        context.setCheckpointDir(directory)
    return df.checkpoint()


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint directory for one run's files.

    The checkpoint directory is the shared folder the cluster names; jobs that
    write intermediate or output files put them there, each run in its own
    new folder so that no path being read is ever overwritten.
    """
    import uuid

    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write files")
    return f"{root.rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex}"
