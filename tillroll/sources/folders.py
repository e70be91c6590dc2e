"""Atomic publishing of output directories on any Hadoop file system.

Output is written to a hidden staging path and renamed on success, so a published directory is always complete.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
Output from earlier runs is never deleted: replaced output is moved to a sibling `_superseded` directory.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SUPERSEDED = "_superseded"

_BASIS_NOTE = "_MADE_FROM"
_ARGUMENTS_NOTE = "_ARGUMENTS"


class ArgumentMismatchError(ValueError):
    """Raised when a job is resumed with different arguments from its previous run."""


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified absolute path, including its file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in `folder` that start with `prefix`, or an empty list if `folder` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists and will not be overwritten.")


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to `path` if the block succeeds."""
    if not replace:
        fail_if_exists(spark, path)
    with scratch_in(spark, _get_parent_path(spark, path)) as staging_path:
        yield staging_path
        if replace:
            archive_existing(spark, path)
        move(spark, staging_path, path)


@contextmanager
def scratch_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique temporary path under `folder`, hidden from its readers, and delete it on exit."""
    temp_dir = f"{folder}/_draft-{uuid4().hex}"
    try:
        yield f"{temp_dir}/draft"
    finally:
        delete_folder(spark, temp_dir)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    fail_if_exists(spark, target)
    fs, target_path = _resolve_hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing output at `path` to `_superseded` so that it can be replaced."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        move(
            spark,
            path,
            f"{_get_parent_path(spark, path)}/{SUPERSEDED}/{uuid4().hex}/{hadoop_path.getName()}",
        )


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller created in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_file(spark, path, text.encode())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_if_stale(
    spark: SparkSession, path: str, basis: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a staging directory and publish it at `path`, unless the stored cache key matches `basis`."""
    if read_small_file(spark, f"{path}/{_BASIS_NOTE}") != basis:
        with publishing(spark, path, replace=True) as staging_path:
            write(staging_path)
            write_note(spark, f"{staging_path}/{_BASIS_NOTE}", basis)


def require_same_arguments(
    spark: SparkSession, folder: str, arguments: Mapping[str, object]
) -> None:
    """Save `arguments` in `folder` on the first run, and raise `ArgumentMismatchError` if they differ later."""
    path = f"{folder}/{_ARGUMENTS_NOTE}"
    current_args = json.dumps(arguments, sort_keys=True)
    saved_args = read_small_file(spark, path)
    if saved_args is None:
        with publishing(spark, path) as staging_path:
            write_note(spark, staging_path, current_args)
    elif saved_args != current_args:
        raise ArgumentMismatchError(
            f"{folder} was started with {saved_args} and cannot go on with {current_args}."
        )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under `path` is added, removed or modified. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, digest {digest}"


def _get_parent_path(spark: SparkSession, path: str) -> str:
    return _resolve_hadoop_path(spark, path)[1].getParent().toString()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and qualified `Path` for `path`. PySpark has no public API for this."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
