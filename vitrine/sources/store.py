"""Versioned Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so every write goes to a new directory, and a commit completes by
publishing a small manifest that lists the current directories of each table:

    <root>/_manifests/commit-000000007.json
    <root>/load_log/version=7-<label>.<attempt>/
    <root>/raw_exhibitions/version=7-<label>.<attempt>/month=2026-06-01/
    <root>/raw_exhibition_stats/version=7-<label>.<attempt>/snapshot_date=2026-06-16/

A job that stops before publishing its manifest has no visible effect. Files are never overwritten or deleted.
A store supports only one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from vitrine.operators.rows import union_by_name
from vitrine.schemas import DAY, Table
from vitrine.session import run_concurrently, enable_concurrent_writers
from vitrine.sources.files import Folder
from vitrine.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_MAX_COMMITS = 10**9
# Sidecar file that records how to commit the data files of a labelled write.
_WRITE_METADATA_FILE = "_write.json"
_EMPTY_TABLE_STATE = {"folders": [], "adopted": None, "emptied": []}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns declared by the target table."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder and cast columns to match the table schema, raising `MissingColumnsError` if any are missing."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table.name} lacks {', '.join(missing)}")
    return df.to(table.schema)


def partition_sql(table: Table) -> str:
    """Return the SQL expression for a row's partition value. A null `dated_by` value maps to January 1970."""
    if table.dated_by is None:
        return table.partition
    return f"trunc(coalesce(CAST({table.dated_by} AS DATE), DATE'1970-01-01'), 'month')"


def partition_column(table: Table) -> Column:
    return expr(partition_sql(table)).alias(table.partition)


@dataclass(frozen=True)
class Write:
    """A full table overwrite, a dynamic partition overwrite, or an append to an unpartitioned table.

    Partitions in `replaces` are overwritten even if they receive no rows. `leaves` lists all other
    non-empty partitions, if known. Adopted files that supply none of those are no longer read.
    Rows of a daily-partitioned table are rebalanced by day before writing, unless `gathered` says they already are.
    """

    table: Table
    rows: DataFrame
    mode: Literal["replace", "partitions", "append"] = "replace"
    replaces: Collection[object] = ()
    leaves: Collection[object] | None = None
    gathered: bool = False

    def __post_init__(self) -> None:
        if self.mode not in (
            "replace",
            "partitions" if self.table.partition else "append",
        ):
            raise ValueError(
                f"mode {self.mode} does not suit the layout of {self.table.name}"
            )


class Store:
    """The tables under one root directory, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.root
        self._manifest = {
            "commit": 0,
            "label": None,
            "progress": {},
            "tables": {},
            "views": {},
        }
        if self._has_commit(1):
            # Commit IDs are contiguous, so binary search finds the latest without listing every manifest.
            latest_id = bisect_left(
                range(1, _MAX_COMMITS),
                True,
                key=lambda commit_id: not self._has_commit(commit_id),
            )
            self._manifest |= json.loads(
                self._folder.read_text(_manifest_path(latest_id))
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    @property
    def uri(self) -> str:
        return self._folder.uri

    @property
    def last_label(self) -> str | None:
        return self._manifest["label"]

    @property
    def progress(self) -> Mapping[str, int]:
        """The last committed progress marker of each job."""
        return self._manifest["progress"]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def table(self, name: str) -> Table:
        """Return the table definition recorded by its most recent write."""
        entry = self._manifest["tables"][name]
        partitioning = {
            "partition": entry["partition"],
            "dated_by": entry.get("dated_by"),
        }
        return Table.like(
            name,
            StructType.fromJson(entry["schema"]),
            tuple(entry["key"]),
            **partitioning,
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's current store-managed data directories, relative to the table root."""
        return self._entry(table)["folders"]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which are safe to delete while no job is running."""
        unused = []
        for table in map(self.table, self._manifest["tables"]):
            referenced = set(self.folders(table))
            for version in self._folder.names(table.name, "version="):
                folders = self._parts(table, version)
                unused += [
                    f"{self.root}/{table.name}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return unused

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally listing and scanning only `partitions`. An unwritten table reads as empty."""
        partition_values = (
            None if partitions is None else {str(value) for value in partitions}
        )
        scans = [
            *self._scan_written(table, partition_values),
            *self._scan_adopted(table, partition_values),
        ]
        return (
            union_by_name(scans)
            if scans
            else self.spark.createDataFrame([], table.schema).limit(0)
        )

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet data as tables in place. The files must remain available and are never modified."""
        uris = {table: Folder(self.spark, path).uri for table, path in paths.items()}
        self._publish(
            {
                table: _EMPTY_TABLE_STATE | {"adopted": uri}
                for table, uri in uris.items()
            }
        )

    def expose(self, namespace: str, tables: Sequence[Table]) -> None:
        """Create catalog views in `namespace` for tables partitioned by day or month. Each commit refreshes them."""
        views = {f"{namespace}.{table.name}": table.columns for table in tables}
        self._publish({}, self.last_label, views=views)

    def stage(
        self, writes: Sequence[Write], label: str | None = None
    ) -> list[list[str]]:
        """Run the writes concurrently without committing them, and return the output directories of each.

        `label` identifies the input of the next commit and acts as an idempotency key: writes that an
        earlier attempt completed under the same label are skipped.
        """
        return run_concurrently(
            self.spark, [partial(self._stage_one, write, label) for write in writes]
        )

    def finished_write(self, table: Table, label: str) -> Write | None:
        """Recover the write an earlier attempt staged for the next commit, if any, to avoid replanning on restart."""
        version = self._attempt_with(_WRITE_METADATA_FILE, table, label)
        if version is None:
            return None
        df = (
            self.spark.read.schema(table.schema)
            .parquet(f"{self.root}/{table.name}/{version}")
            .to(table.schema)
        )
        return Write(
            table,
            df,
            **json.loads(
                self._folder.read_text(f"{table.name}/{version}/{_WRITE_METADATA_FILE}")
            ),
        )

    def commit(
        self,
        writes: Sequence[Write],
        label: str | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Run the writes, one per table, and commit them atomically along with the job's progress."""
        staged = zip(writes, self.stage(writes, label))
        self._publish(
            {
                write.table: self._entry_after(write, folders)
                for write, folders in staged
            },
            label,
            progress,
        )

    def _has_commit(self, commit_id: int) -> bool:
        return self._folder.exists(_manifest_path(commit_id))

    def _entry(self, table: Table) -> dict:
        return _EMPTY_TABLE_STATE | self._manifest["tables"].get(table.name, {})

    def _adopted(self, table: Table) -> tuple[str | None, set[str]]:
        """Return the path a table was adopted from, if any, and the partitions overwritten since then."""
        entry = self._entry(table)
        return entry["adopted"], {
            *map(_parse_partition_value, entry["folders"]),
            *entry["emptied"],
        }

    def _scan_written(
        self, table: Table, partitions: set[str] | None
    ) -> list[DataFrame]:
        base_path = f"{self.root}/{table.name}"
        paths = [
            f"{base_path}/{folder}"
            for folder in self.folders(table)
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return []
        return [
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .to(table.schema)
        ]

    def _scan_adopted(
        self, table: Table, partitions: set[str] | None
    ) -> list[DataFrame]:
        path, overwritten = self._adopted(table)
        if not path:
            return []
        df = self.spark.read.schema(table.schema).parquet(path).to(table.schema)
        if table.partition is None:
            return [df]
        partition_col = partition_column(table)
        return [
            df.filter(
                ~partition_col.isin(overwritten)
                if partitions is None
                else partition_col.isin(partitions - overwritten)
            )
        ]

    def _view_text(self, table: Table, columns: Sequence[str]) -> str:
        """Build the SQL equivalent of `read` for `columns`. Days are parsed from file paths, which Spark still prunes."""
        typed_nulls = ", ".join(
            f"CAST(NULL AS {table.types[name].simpleString()}) AS {name}"
            for name in columns
        )
        scans = [f"SELECT {typed_nulls} WHERE false"]
        if folders := self.folders(table):
            day_expr = f"CAST(regexp_extract(_metadata.file_path, '{DAY}=([^/]+)/[^/]+$') AS DATE)"
            projection = ", ".join(
                day_expr if name == table.partition else name for name in columns
            )
            scans.append(
                f"SELECT {projection} FROM parquet.`{self.uri}/{table.name}/{{{','.join(folders)}}}`"
            )
        path, overwritten = self._adopted(table)
        if path:
            predicate = f"string({partition_sql(table)}) NOT IN ({', '.join(map(repr, sorted(overwritten)))})"
            scans.append(
                f"SELECT {', '.join(columns)} FROM parquet.`{path}` WHERE {predicate if overwritten else 'true'}"
            )
        return " UNION ALL ".join(scans)

    def _renew_views(self) -> None:
        for view, columns in self._manifest["views"].items():
            namespace, _, name = view.partition(".")
            if self.spark.catalog.databaseExists(namespace):
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS {self._view_text(self.table(name), columns)}"
                )
            else:
                log.warning(
                    "%s is not in this session's catalog, so it keeps showing an earlier commit",
                    view,
                )

    def _version_prefix(self, label: str | None) -> str:
        return f"version={self._manifest['commit'] + 1}-{label or 'write'}."

    def _attempt_with(
        self, marker_file: str, table: Table, label: str | None
    ) -> str | None:
        """Find the directory of an earlier attempt at the next commit that contains `marker_file`, if any."""
        attempts = (
            self._folder.names(table.name, self._version_prefix(label)) if label else []
        )
        return next(
            (
                name
                for name in attempts
                if self._folder.exists(f"{table.name}/{name}/{marker_file}")
            ),
            None,
        )

    def _stage_one(self, write: Write, label: str | None) -> list[str]:
        table = write.table
        version = self._attempt_with("_SUCCESS", table, label)
        if version is None:
            version = self._version_prefix(label) + uuid4().hex[:8]
            _write_parquet(
                conform_to_schema(write.rows, table),
                f"{self.root}/{table.name}/{version}",
                table,
                write.gathered,
            )
            if label:
                self._folder.create_text(
                    f"{table.name}/{version}/{_WRITE_METADATA_FILE}",
                    _serialize_write_metadata(write),
                )
        return self._parts(table, version)

    def _parts(self, table: Table, version: str) -> list[str]:
        if table.partition is None:
            return [version]
        return [
            f"{version}/{name}"
            for name in self._folder.names(
                f"{table.name}/{version}", f"{table.partition}="
            )
        ]

    def _entry_after(self, write: Write, new_folders: list[str]) -> dict:
        base_entry = (
            _EMPTY_TABLE_STATE if write.mode == "replace" else self._entry(write.table)
        )
        written_partitions = set(map(_parse_partition_value, new_folders))
        truncated = set(map(str, write.replaces)) - written_partitions
        overwritten = (
            written_partitions | truncated if write.mode == "partitions" else set()
        )
        retained = [
            folder
            for folder in base_entry["folders"]
            if _parse_partition_value(folder) not in overwritten
        ]
        if write.leaves is not None and set(map(str, write.leaves)) <= set(
            map(_parse_partition_value, retained)
        ):
            return _EMPTY_TABLE_STATE | {"folders": retained + new_folders}
        return base_entry | {
            "folders": retained + new_folders,
            "emptied": sorted(truncated.union(base_entry["emptied"])),
        }

    def _publish(
        self,
        entries: Mapping[Table, dict],
        label: str | None = None,
        progress: Mapping[str, int] | None = None,
        views: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        table_metadata = {
            table.name: _serialize_table_definition(table) | entry
            for table, entry in entries.items()
        }
        manifest = {
            "commit": self._manifest["commit"] + 1,
            "label": label,
            "progress": {**self.progress, **(progress or {})},
            "tables": self._manifest["tables"] | table_metadata,
            "views": {**self._manifest["views"], **(views or {})},
        }
        self._folder.create_text(
            _manifest_path(manifest["commit"]), json.dumps(manifest)
        )
        self._manifest = manifest
        self._renew_views()


def _serialize_table_definition(table: Table) -> dict:
    partitioning = {"partition": table.partition, "dated_by": table.dated_by}
    return {"schema": table.schema.jsonValue(), "key": table.key, **partitioning}


def _serialize_write_metadata(write: Write) -> str:
    retained_partitions = None if write.leaves is None else list(write.leaves)
    return json.dumps(
        {
            "mode": write.mode,
            "replaces": list(write.replaces),
            "leaves": retained_partitions,
        },
        default=str,
    )


def _manifest_path(commit_id: int) -> str:
    return f"_manifests/commit-{commit_id:09d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the trailing partition value from a directory path."""
    return folder.rpartition("=")[2]


def _write_parquet(df: DataFrame, path: str, table: Table, is_clustered: bool) -> None:
    if table.dated_by:
        df = df.select("*", partition_column(table))
        enable_concurrent_writers(df.sparkSession)
    if table.partition == DAY and not is_clustered:
        # Rebalance so that each task does not write a file for every day. Large days are still split across tasks.
        df = df.hint("rebalance", DAY)
    df.write.parquet(path, partitionBy=table.partition)


def write_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Commit one table to a scratch store and read it back."""
    store = Store.scratch(df.sparkSession)
    store.commit([Write(table, df)])
    return store.read(table)
