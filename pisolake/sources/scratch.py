"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint folder."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed once and stays stable when reused."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet so Spark knows its actual size.

    A join then broadcasts the table if it is below Spark's threshold, without first shuffling the
    other side. Above the threshold, both sides are shuffled and skewed partitions are split. In a
    loop, the actual size also replaces an estimate that would grow with every iteration. Spark is
    asked to clean up the upstream shuffle files immediately, as nothing will read them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enables the setting disables it, so concurrent threads can't leave it on.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlsplit(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="pisolake-")
