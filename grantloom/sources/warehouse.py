"""A directory of named Parquet tables with atomic multi-table commits.

Data files are immutable. An update writes new partitions and then commits one small manifest
listing the current ones, so an interrupted job leaves the previous snapshot intact and a read is
always a plain scan. Tables not listed in the manifest are looked up at
``<location>/<name>.parquet``.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy, deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, left, length, lit, pmod
from pyspark.sql.types import StructType

from grantloom.errors import MissingInputError, WriteConflictError
from grantloom.model import SCHEMAS, WAREHOUSE_TABLES
from grantloom.operators.joins import filter_by_key, union_all
from grantloom.session import run_concurrently
from grantloom.sources import files
from grantloom.sources.scratch import COMPRESSION, output_folder

# Most queries filter by year, so patents are partitioned by year.
PARTITION_COLUMNS = {"patents": "year"}
# Target rows per partition for other upserted tables. Keys that differ only in their suffix hash
# to the same bucket, so a batch of consecutive IDs touches few partitions.
PARTITION_ROWS = 5_000_000
_KEY_SUFFIX_LENGTH = 4
_BUCKET_COLUMN = "key_part"
# When a table is first split into at most this many partitions, every task writes its own file to
# each, avoiding a full shuffle. Later upserts compact the partitions they touch.
_MAX_UNCOMPACTED_PARTITIONS = 64

# Paths written by this process, keyed by location. Nothing else is ever deleted.
_OWNED_FOLDERS: dict[str, list[files.OwnedFolder]] = defaultdict(list)
_OWNED_MANIFESTS: dict[str, list[files.OwnPath]] = defaultdict(list)


class Warehouse:
    """A snapshot of the tables at a location, as of this instance's creation or last update.

    Tables missing from the location fall back to ``base``, which is read-only.
    """

    def __init__(
        self, spark: SparkSession, location: str, base: "Warehouse | None" = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._base = base
        self._manifest = self._latest_manifest()

    def __contains__(self, name: str) -> bool:
        return (
            name in self._manifest["tables"]
            or files.exists(self.spark, self._plain_path(name))
            or (self._base is not None and name in self._base)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._manifest["tables"]:
            return self._scan(name).drop(_BUCKET_COLUMN)
        if files.exists(self.spark, self._plain_path(name)):
            return self.spark.read.load(
                self._plain_path(name), "parquet", SCHEMAS.get(name)
            )
        if self._base is not None:
            return self._base[name]
        raise MissingInputError(
            f"There is no table '{name}' at {self.location}. Load it first."
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the given order."""
        return [self[name] for name in names]

    def matching(self, name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Semi-join the table with ``keys_df`` on ``key``, pruning partitions where possible."""
        entry = self._manifest["tables"].get(name, {})
        if entry.get("key") != key:
            return filter_by_key(self[name], keys_df, key, "left_semi")
        bucket_filter = _null_safe_isin(
            _BUCKET_COLUMN,
            _distinct_values(keys_df.select(_key_bucket(key, entry["parts"]))),
        )
        return filter_by_key(
            self._scan(name).filter(bucket_filter).drop(_BUCKET_COLUMN),
            keys_df,
            key,
            "left_semi",
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables."""
        return self._manifest["notes"].get(name, default)

    def version_of(self, name: str) -> str:
        """Return a version token that changes whenever an update modifies the table."""
        if entry := self._manifest["tables"].get(name):
            return " ".join(entry["folders"])
        return (
            self._base.version_of(name)
            if self._base is not None
            else self._plain_path(name)
        )

    def working_copy(self, location: str | None = None) -> "Warehouse":
        """Return a copy-on-write warehouse that stores changes to these tables at ``location``."""
        return Warehouse(self.spark, output_folder(self.spark, location), base=self)

    def register_views(self) -> None:
        """Register patents, inventors, companies and relationships as temporary views."""
        for name in WAREHOUSE_TABLES:
            self[name].createOrReplaceTempView(name)

    def folders_in_use(self) -> dict[str, list[str]]:
        """Return the directories holding each stored table's current partitions, oldest first."""
        return {
            name: [f"{self.location}/{folder}" for folder in entry["folders"]]
            for name, entry in self._manifest["tables"].items()
        }

    @contextmanager
    def update(self, keep_previous: bool = True) -> Iterator["Update"]:
        """Stage changes and commit them atomically if the block exits without an error.

        Superseded directories written by this process are then deleted. If ``keep_previous`` is
        true, the previous snapshot is retained for queries that are still reading it.
        """
        pending = copy(self)
        pending._manifest = deepcopy(self._manifest) | {
            "version": self._manifest["version"] + 1
        }
        update = Update(pending)
        try:
            yield update
        except Exception:
            update.discard()
            raise
        path = f"{self.location}/_manifests/{pending._manifest['version']:012d}.json"
        is_current = self._latest_manifest()["version"] == self._manifest["version"]
        manifest = is_current and files.create_text(
            self.spark, path, json.dumps(pending._manifest)
        )
        if not manifest:
            update.discard()
            raise WriteConflictError(
                f"Another job has changed {self.location}. Run this again."
            )
        _OWNED_FOLDERS[self.location] += update.written
        _OWNED_MANIFESTS[self.location].append(manifest)
        self._expire([pending, self] if keep_previous else [pending])
        self._manifest = pending._manifest

    def _expire(self, retained: list["Warehouse"]) -> None:
        in_use = set().union(
            *(
                paths
                for snapshot in retained
                for paths in snapshot.folders_in_use().values()
            )
        )
        folders = _OWNED_FOLDERS[self.location]
        manifests = _OWNED_MANIFESTS[self.location]
        for folder in [folder for folder in folders if folder.path not in in_use]:
            folders.remove(folder)
            folder.remove()
        while len(manifests) > 2:
            manifests.pop(0).remove()

    def _latest_manifest(self) -> dict:
        if latest_path := files.last_match(
            self.spark, f"{self.location}/_manifests/*.json"
        ):
            return json.loads(files.read_text(self.spark, latest_path))
        return {"version": 0, "tables": {}, "notes": {}}

    def _scan(self, name: str) -> DataFrame:
        entry = self._manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])

        def read(folder: str, partitions: list[str]) -> DataFrame:
            path = f"{self.location}/{folder}"
            reader = self.spark.read.schema(schema).option("basePath", path)
            return reader.parquet(
                *([f"{path}/{partition}" for partition in partitions] or [path])
            )

        return union_all(read(*item) for item in entry["folders"].items()).select(
            *schema.names
        )

    def _plain_path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"


class Update:
    """Staged warehouse changes that are written but not yet visible to readers.

    Attributes:
        tables: the pending warehouse snapshot, including all changes staged so far.
    """

    def __init__(self, tables: Warehouse):
        self.tables = tables
        self.written: list[files.OwnedFolder] = []
        self._entries = tables._manifest["tables"]

    def note(self, name: str, value: Any) -> None:
        """Stage a small JSON metadata value, such as the last batch ID, to commit with the tables."""
        self.tables._manifest["notes"][name] = value

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        self._entries[name] = self._write(name, df)
        return self.tables[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace` for several tables concurrently."""
        return run_concurrently(
            self.tables.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def upsert(self, name: str, source_df: DataFrame, key: str) -> DataFrame:
        """Upsert ``source_df``, replacing all existing rows with matching keys; return the table.

        Key matching is null-safe. Only affected partitions are rewritten, unless the table is not
        yet partitioned or needs more partitions. ``source_df`` is read more than once, so it
        should be materialized.
        """
        target_df = self.tables[name] if name in self.tables else source_df.limit(0)
        entry = self._entries.get(name, {})
        bucket_spec = {}
        partition_col = PARTITION_COLUMNS.get(name, _BUCKET_COLUMN)
        if partition_col == _BUCKET_COLUMN:
            num_buckets = (
                1
                << (
                    target_df.unionByName(source_df).count() // PARTITION_ROWS
                ).bit_length()
            )
            bucket_spec = {"key": key, "parts": max(num_buckets, entry.get("parts", 1))}
            bucket = _key_bucket(key, bucket_spec["parts"])
            target_df = target_df.withColumn(_BUCKET_COLUMN, bucket)
            affected_df = source_df = source_df.withColumn(_BUCKET_COLUMN, bucket)
        else:
            affected_df = source_df.unionByName(
                filter_by_key(target_df, source_df, key, "left_semi")
            )

        retained_folders = {}
        rebalance = (
            partition_col != _BUCKET_COLUMN
            or bucket_spec["parts"] > _MAX_UNCOMPACTED_PARTITIONS
        )
        if entry and bucket_spec.items() <= entry.items():
            affected_partitions = _distinct_values(affected_df.select(partition_col))
            target_df = self.tables._scan(name).filter(
                _null_safe_isin(partition_col, affected_partitions)
            )
            retained_folders = _exclude_partitions(
                entry["folders"], partition_col, affected_partitions
            )
            rebalance = True
        unmatched_df = filter_by_key(target_df, source_df, key, "left_anti")
        new_entry = self._write(name, unmatched_df.unionByName(source_df), rebalance)
        new_entry["folders"] = retained_folders | new_entry["folders"]
        self._entries[name] = new_entry | bucket_spec
        return self.tables[name]

    def discard(self) -> None:
        """Delete the data staged by this update."""
        while self.written:
            self.written.pop().remove()

    def _write(self, name: str, df: DataFrame, rebalance: bool = True) -> dict:
        spark = self.tables.spark
        location = self.tables.location
        folder = files.OwnedFolder(spark, f"{location}/{name}")
        self.written.append(folder)
        partition_col = (
            _BUCKET_COLUMN
            if _BUCKET_COLUMN in df.columns
            else PARTITION_COLUMNS.get(name)
        )
        # Unlike repartition, rebalance splits a skewed partition across many tasks.
        output_df = (
            df.hint("rebalance", partition_col) if partition_col and rebalance else df
        )
        output_df.write.parquet(
            folder.path, "append", partitionBy=partition_col, compression=COMPRESSION
        )
        partitions = (
            files.matching_names(spark, f"{folder.path}/{partition_col}=*")
            if partition_col
            else []
        )
        relative_path = folder.path.removeprefix(f"{location}/")
        return {"schema": df.schema.jsonValue(), "folders": {relative_path: partitions}}


def _key_bucket(key: str, num_buckets: int) -> Column:
    key_str = col(key).cast("string")
    return pmod(
        F.hash(left(key_str, length(key_str) - _KEY_SUFFIX_LENGTH)), num_buckets
    )


def _null_safe_isin(column: str, values: list) -> Column:
    return coalesce(col(column).isin(values), isnull(column) & lit(None in values))


def _distinct_values(df: DataFrame) -> list:
    return [value for (value,) in df.distinct().collect()]


def _exclude_partitions(
    folders: dict[str, list[str]], column: str, values: list
) -> dict[str, list[str]]:
    """Return ``folders`` without the partitions for ``values``, omitting entries left empty."""
    excluded = {
        f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values
    }
    remaining = {
        folder: sorted(set(partitions) - excluded)
        for folder, partitions in folders.items()
    }
    return {
        folder: partitions for folder, partitions in remaining.items() if partitions
    }
