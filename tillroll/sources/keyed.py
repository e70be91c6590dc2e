"""Tables with one row per key that support upserting a batch without rewriting the whole table."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.joins import lookup_join
from tillroll.operators.pruning import build_pruning_filter
from tillroll.sources import folders
from tillroll.sources.tables import create_empty_df

_VERSION_PREFIX = "version-"
_VERSION_COLUMN = "version"
_PARTS_MANIFEST = "_PARTS"


class KeyedTable:
    """A merge-on-read table of versioned Parquet directories sorted by key. The highest `version` of a key wins.

    Each upsert compacts the most recent directories into the new version while each is at most twice the size
    accumulated so far. A table of n rows thus has O(log n) directories, and small batches do not rewrite large ones.
    Each version is committed atomically with a manifest of the directories that make up the table.
    The first key column must be an integer.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = schema

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been written."""
        dir_names = folders.list_names(self._spark, self._path, _VERSION_PREFIX)
        return max(
            (int(name.removeprefix(_VERSION_PREFIX)) + 1 for name in dir_names),
            default=0,
        )

    def folders_in_use(self) -> list[str]:
        """Return the directories needed to read the table and replay its last batch. The rest only hold history."""
        next_version = self.next_version()
        return [
            *map(
                self._folder,
                sorted(
                    self._parts(before=next_version)
                    | self._parts(before=max(next_version - 1, 0))
                ),
            )
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been written."""
        return self._latest(self._rows(self._parts(before=self.next_version()))).drop(
            _VERSION_COLUMN
        )

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching `keys_df` prior to version `before`. Only Parquet pages near those keys are read."""
        df = self._rows(self._parts(before))
        if before > 0:
            pruned_df = df.filter(build_pruning_filter(keys_df, self._keys[0]))
            df = lookup_join(pruned_df, keys_df.select(*self._keys), self._keys, "semi")
        return self._latest(df).drop(_VERSION_COLUMN)

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Write the next version, or rewrite the current one on retry. `updates_df` must be materialized and unique by key."""
        if not 0 <= (expected_version := self.next_version()) - version <= 1:
            raise RuntimeError(
                f"{self._path} expects version {expected_version}, not {version}."
            )
        manifest = self._parts(before=version)
        versions_to_compact = []
        row_count = updates_df.count()
        while manifest and manifest[latest_version := max(manifest)] <= 2 * row_count:
            versions_to_compact.append(latest_version)
            row_count += manifest.pop(latest_version)

        df = updates_df.select(
            *self._schema.names, F.lit(version).cast("bigint").alias(_VERSION_COLUMN)
        )
        if versions_to_compact:
            df = self._latest(df.union(self._rows(versions_to_compact)))
        with folders.publishing(
            self._spark, self._folder(version), replace=True
        ) as staging_path:
            df.orderBy(*self._keys).write.parquet(staging_path)
            folders.write_note(
                self._spark,
                f"{staging_path}/{_PARTS_MANIFEST}",
                json.dumps([*manifest.items(), (version, row_count)]),
            )

    def _parts(self, before: int) -> dict[int, int]:
        """Return the manifest prior to version `before`, mapping each live version to its input row count."""
        if before == 0:
            return {}
        return dict(
            json.loads(
                folders.read_small_file(
                    self._spark, f"{self._folder(before - 1)}/{_PARTS_MANIFEST}"
                )
            )
        )

    def _rows(self, versions: Iterable[int]) -> DataFrame:
        storage_schema = StructType(
            [*self._schema, StructField(_VERSION_COLUMN, LongType())]
        )
        paths = [*map(self._folder, versions)]
        return (
            self._spark.read.schema(storage_schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, storage_schema)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in df.columns if name not in self._keys)
        )
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(value_struct, _VERSION_COLUMN).alias("_values")
        )
        return latest_df.select(*self._keys, "_values.*").select(
            *self._schema.names, _VERSION_COLUMN
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/{_VERSION_PREFIX}{version:08d}"
