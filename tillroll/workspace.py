"""Helpers for intermediate results, which are stored in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillroll/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, so that downstream steps avoid recomputing it and see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)
