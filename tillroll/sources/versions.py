"""Versioned tables that are fully rewritten on each update, such as running totals and leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.sources import folders
from tillroll.sources.tables import create_empty_df, read_if_written, write_table

_VERSION_PREFIX = "version-"
_RETAINED_VERSIONS = 3


class VersionedTable:
    """A table stored as numbered Parquet snapshots under one path, where the highest version is current.

    Versions are published atomically, so readers see either the old or the new snapshot, never a mix.
    A long-running writer retains only its most recent versions, and deletes only versions it published itself.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._published: list[str] = []

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        names = folders.list_names(self._spark, self._path, _VERSION_PREFIX)
        return max(
            (int(name.removeprefix(_VERSION_PREFIX)) + 1 for name in names), default=0
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.next_version() > 0

    def current_folder(self) -> str | None:
        """Return the folder of the current version, or None if nothing has been published."""
        return self._folder(self.next_version() - 1) if self.exists() else None

    def read(self) -> DataFrame:
        """Read the current version. If there is none and the schema is known, return an empty DataFrame."""
        if folder := self.current_folder():
            reader = (
                self._spark.read
                if self._schema is None
                else self._spark.read.schema(self._schema)
            )
            return reader.parquet(folder)
        if self._schema is None:
            raise FileNotFoundError(f"No version of {self._path} has been published.")
        return create_empty_df(self._spark, self._schema)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as the new current version and return a DataFrame that reads the written files."""
        folder = self._folder(self.next_version())
        published_df = write_table(df, folder, partition_by)
        self._published.append(folder)
        if len(self._published) > _RETAINED_VERSIONS:
            folders.delete_folder(self._spark, self._published.pop(0))
        return published_df

    def record_inputs(self, inputs_df: DataFrame) -> DataFrame:
        """Record the inputs of the next version. They count as committed only once that version is published."""
        return write_table(
            inputs_df,
            f"{self._path}/inputs/version={self.next_version()}",
            replace=True,
        )

    def recorded_inputs(self, schema: StructType) -> DataFrame:
        """Return the inputs recorded for all published versions, so a job can avoid processing them twice."""
        versioned_schema = StructType([*schema, StructField("version", LongType())])
        inputs_df = read_if_written(
            self._spark, f"{self._path}/inputs", versioned_schema
        )
        return inputs_df.filter(F.col("version") < self.next_version()).drop("version")

    def _folder(self, version: int) -> str:
        return f"{self._path}/{_VERSION_PREFIX}{version:08d}"
