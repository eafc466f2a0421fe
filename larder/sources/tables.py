"""Versioned Parquet tables with atomic commits and time travel.

Spark writes every change to a new folder, ``<table>/v<number>``. Once the write completes, a small
manifest, ``<table>/_versions/<number>.json``, records the folders and schema of that version.
Readers resolve data through the manifests, so a job that fails mid-write leaves the previous version
intact, even on object stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.operators.joins import drill_across, split_by_keys, union_all
from larder.session import create_local_df
from larder.sources.filesystem import FileSystem, get_size_in_bytes
from larder.sources.sql_names import register_table

_WORKING_COPY = "working_copy"


class VersionNotFound(LookupError):
    """The table or the requested version does not exist."""


class UnsafeAppend(RuntimeError):
    """The append would hide existing columns or duplicate existing rows."""


def _version_folder(number: int) -> str:
    return f"v{number:08d}"


@dataclass(frozen=True)
class Version:
    """Manifest of a table snapshot. ``batch`` is the ID of the micro-batch that produced it, if any.

    The data is in ``folders`` plus the folders of all versions from ``appended_since`` onward,
    which keeps the manifest small regardless of the number of appends.
    """

    number: int
    operation: str
    committed_at: str
    schema: dict
    folders: Sequence[str]
    batch: int | None = None
    appended_since: int | None = None

    @property
    def _appended(self) -> range:
        return (
            range(0)
            if self.appended_since is None
            else range(self.appended_since, self.number + 1)
        )

    @property
    def all_folders(self) -> list[str]:
        return [*self.folders, *map(_version_folder, self._appended)]

    def folder_patterns(self) -> Iterator[str]:
        """Yield a compact set of globs matching exactly ``all_folders``, e.g. ``v000001??`` for 100 appends."""
        yield from self.folders
        number = self._appended.start
        while number in self._appended:
            wildcard_digits = max(
                n
                for n in range(8)
                if number % 10**n == 0 and number + 10**n - 1 in self._appended
            )
            yield _version_folder(number)[: 9 - wildcard_digits] + "?" * wildcard_digits
            number += 10**wildcard_digits


class Table:
    """A versioned Parquet table at ``path``. If ``sql_name`` is set, each commit updates that catalog entry."""

    def __init__(
        self, spark: SparkSession, path: str, sql_name: tuple[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.sql_name = sql_name
        self._files = FileSystem(spark, self.path)
        self._rewrite_note = f"{self.path}/_being_rewritten"
        self._versions_seen = 0

    def exists(self) -> bool:
        return self._files.exists(self._version_file(0))

    def version(self, number: int | None = None) -> Version:
        """Load the manifest of the given version, defaulting to the current one."""
        manifest_path = self._version_file(
            self._next_number() - 1 if number is None else number
        )
        if not self._files.exists(manifest_path):
            raise VersionNotFound(
                f"no table at {self.path}"
                if number is None
                else f"no version {number} of {self.path}"
            )
        return Version(**json.loads(self._files.read_text(manifest_path)))

    def versions(self) -> list[Version]:
        return [self.version(number) for number in range(self._next_number())]

    def history(self) -> DataFrame:
        """Return one row per version: ``version``, ``operation``, ``committed_at`` and ``is_current``."""
        versions = self.versions()
        return create_local_df(
            self.spark,
            [
                (
                    v.number,
                    v.operation,
                    datetime.fromisoformat(v.committed_at),
                    v is versions[-1],
                )
                for v in versions
            ],
            "version int, operation string, committed_at timestamp, is_current boolean",
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version with the schema it was committed with, defaulting to the current version."""
        snapshot = self.version(version)
        return self._scan(snapshot.schema, snapshot.all_folders)

    def read_all_versions(self) -> DataFrame:
        """Union all unexpired versions, adding a ``version`` column for tracing a row's history."""
        return union_all(
            self._scan(version.schema, version.all_folders).selectExpr(
                f"{version.number} AS version", "*"
            )
            for version in self.versions()
            if all(map(self._is_stored, version.all_folders))
        )

    def size_bytes(self) -> int:
        """Return the total size of the current version's data files."""
        return get_size_in_bytes(self.spark, self._paths(self.version().all_folders))

    def publish_name(self) -> None:
        """Register the current version in the catalog, if the table has a ``sql_name``."""
        if self.sql_name:
            current = self.version()
            first, *rest = [*current.folder_patterns()] or ["empty"]
            folder_glob = f"{{{','.join([first, *rest])}}}" if rest else first
            register_table(
                self.spark,
                *self.sql_name,
                StructType.fromJson(current.schema),
                f"{self.path}/{folder_glob}",
            )

    def history_with_total(self, column: str) -> DataFrame:
        """Return the history with each version's row count (``registros``) and ``column`` sum, to spot bad loads."""
        measures_df = self.read_all_versions().selectExpr(
            "version", "1 AS registros", f"{column} AS {column}_total"
        )
        return (
            self.history()
            .join(drill_across([measures_df], ["version"]), "version", "left")
            .fillna(0)
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return a DataFrame over the written files."""
        version = self._commit("WRITE", df.schema.jsonValue(), self._save(df))
        return self._scan(version.schema, version.folders)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, which must match the table schema, without rewriting existing files."""
        folders, appended_since = [], None
        if self.exists():
            current = self.version()
            table_schema = StructType.fromJson(current.schema).simpleString()
            if df.schema.simpleString() != table_schema:
                raise UnsafeAppend(
                    f"{self.path} holds {table_schema}, not {df.schema.simpleString()}"
                )
            folders = current.folders
            appended_since = current.appended_since
        new_folders = self._save(df)
        if new_folders == [self._next_folder()]:
            appended_since = (
                self._next_number() if appended_since is None else appended_since
            )
        else:
            folders = [*self._current_folders(), *new_folders]
            appended_since = None
        self._commit("APPEND", df.schema.jsonValue(), folders, batch_id, appended_since)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df`` on ``keys``, replacing matched rows and inserting the rest.

        ``updates_df`` is evaluated more than once, so persist it if it is expensive. If an update can move
        a row to another partition, pass the pre-update rows in ``replaced``.
        """
        schema = updates_df.schema.jsonValue()
        folders = self._current_folders()
        affected_folders = self._folders_affected_by(
            updates_df if replaced is None else updates_df.unionByName(replaced),
            folders,
        )
        _, unchanged_df = split_by_keys(
            self._scan(schema, affected_folders), updates_df.select(*keys)
        )
        new_folders = self._save(unchanged_df.unionByName(updates_df))
        self._commit(
            "UPSERT",
            schema,
            [*sorted(set(folders) - set(affected_folders)), *new_folders],
        )

    def compact(self) -> None:
        """Compact the small files left by appends into one folder, as a new version with the same data."""
        current = self.version()
        rebalanced_df = self._scan(current.schema, current.all_folders).hint(
            "rebalance"
        )
        self._commit(
            "COMPACT", current.schema, self._save(rebalanced_df), current.batch
        )

    def restore(self, version: int) -> None:
        """Roll back to an earlier version by committing a new version that references its files."""
        snapshot = self.version(version)
        if not all(map(self._is_stored, snapshot.all_folders)):
            raise VersionNotFound(f"version {version} of {self.path} has expired")
        self._commit("RESTORE", snapshot.schema, snapshot.all_folders)

    def purge(self, keys_df: DataFrame) -> dict[int, int | None]:
        """Hard-delete rows matching ``keys_df`` from every version and return the deleted row count per version.

        Only folders with matching rows are rewritten. Rerun the job if it is interrupted. The count
        for an expired version is ``None``, but its remaining files are still purged.
        """
        if self._files.exists(f"{self.path}/{self._next_folder()}"):
            raise RuntimeError(
                f"{self.path} holds the files of an unfinished write; repeat that write first"
            )
        versions = self.versions()
        schemas = {
            folder: version.schema
            for version in reversed(versions)
            for folder in version.all_folders
        }
        if interrupted_folder := self._folder_being_rewritten():
            self._copy_back(interrupted_folder, schemas[interrupted_folder])
        existing_folders = filter(self._is_stored, schemas)
        counts_by_folder = {
            folder: self._purge_folder(folder, schemas[folder], keys_df)
            for folder in existing_folders
        }
        counts_by_version = {
            version.number: [*map(counts_by_folder.get, version.all_folders)]
            for version in versions
        }
        self.publish_name()
        return {
            number: None if None in counts else sum(counts)
            for number, counts in counts_by_version.items()
        }

    def obsolete_folders(self, keep: int) -> list[str]:
        """List folders not referenced by the last ``keep`` versions, for the platform's retention job to delete."""
        versions = self.versions()
        retained_folders = {
            folder
            for version in versions[-max(keep, 1) :]
            for folder in version.all_folders
        }
        all_folders = {folder for version in versions for folder in version.all_folders}
        return [
            f"{self.path}/{folder}" for folder in sorted(all_folders - retained_folders)
        ]

    def _purge_folder(self, folder: str, schema: dict, keys_df: DataFrame) -> int:
        matched_df, retained_df = split_by_keys(self._scan(schema, [folder]), keys_df)
        match_count = matched_df.count()
        if match_count:
            self._overwrite(_WORKING_COPY, retained_df)
            self._files.write_text(self._rewrite_note, folder)
            self._copy_back(folder, schema)
            self._files.remove_folder(f"{self.path}/{_WORKING_COPY}")
        return match_count

    def _copy_back(self, folder: str, schema: dict) -> None:
        self._overwrite(folder, self._scan(schema, [_WORKING_COPY]))
        self._files.write_text(self._rewrite_note, "")

    def _folder_being_rewritten(self) -> str:
        """Return the folder being rewritten, if any. Until that finishes, only the working copy has all its rows."""
        return (
            self._files.read_text(self._rewrite_note)
            if self._files.exists(self._rewrite_note)
            else ""
        )

    def _folders_affected_by(
        self, updates_df: DataFrame, folders: Sequence[str]
    ) -> Sequence[str]:
        return folders

    def _current_folders(self) -> list[str]:
        return self.version().all_folders if self.exists() else []

    def _is_stored(self, folder: str) -> bool:
        return self._files.exists(*self._paths([folder]))

    def _paths(self, folders: Sequence[str]) -> list[str]:
        pending_folder = self._folder_being_rewritten()
        return [
            f"{self.path}/{_WORKING_COPY if folder == pending_folder else folder}"
            for folder in folders
        ]

    def _scan(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *self._paths(folders)
        )

    def _save(self, df: DataFrame) -> list[str]:
        folder = self._next_folder()
        self._overwrite(folder, df)
        return [folder]

    def _overwrite(self, folder: str, df: DataFrame, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")

    def _commit(
        self,
        operation: str,
        schema: dict,
        folders: Sequence[str],
        batch_id: int | None = None,
        appended_since: int | None = None,
    ) -> Version:
        now = datetime.now(UTC).isoformat()
        version = Version(
            self._next_number(),
            operation,
            now,
            schema,
            folders,
            batch_id,
            appended_since,
        )
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self.publish_name()
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _next_number(self) -> int:
        """Find the next version number by exponential search. Numbers are contiguous, so no listing is needed."""
        while self._files.exists(self._version_file(self._versions_seen)):
            stride = 1
            while self._files.exists(
                self._version_file(self._versions_seen + 2 * stride - 1)
            ):
                stride *= 2
            self._versions_seen += stride
        return self._versions_seen

    def _next_folder(self) -> str:
        return _version_folder(self._next_number())


class PartitionedTable(Table):
    """A table partitioned by a string, such as the month, so upserts read and rewrite only affected partitions.

    ``partition_expr`` must be non-null, safe to use in a folder name, and have at most a few thousand values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        sql_name: tuple[str, str] | None = None,
    ) -> None:
        super().__init__(spark, path, sql_name)
        self._partition = partition_expr.alias("part")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(
            row.part for row in df.select(self._partition).distinct().collect()
        )

    def read_partitions(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions of the current version, without listing or opening files in other partitions."""
        current = self.version()
        return self._scan(
            current.schema,
            _prune_partition_folders(current.all_folders, partition_values),
        )

    def _folders_affected_by(
        self, updates_df: DataFrame, folders: Sequence[str]
    ) -> Sequence[str]:
        return (
            _prune_partition_folders(folders, self.partitions_of(updates_df))
            if folders
            else []
        )

    def _save(self, df: DataFrame) -> list[str]:
        folder = self._next_folder()
        # Rebalance so small partitions are written as one file and large ones are split across tasks.
        self._overwrite(
            folder, df.select("*", self._partition).hint("rebalance", "part"), "part"
        )
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{self.path}/{folder}/part=*")
        ]


def _prune_partition_folders(
    folders: Sequence[str], partition_values: Collection[str]
) -> list[str]:
    """Return the given partitions' folders, plus unpartitioned folders, which may hold rows of any partition."""
    included_values = {"", *partition_values}
    return [
        folder for folder in folders if folder.partition("/part=")[2] in included_values
    ]
