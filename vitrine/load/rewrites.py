"""Incremental writes to a store: a load's cost scales with its changes, and it never overwrites newer data.

A change set is materialized once in a working table. The stored keys determine the affected partitions, and
only those are read in full and rewritten. Every written row records its position in the load order.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bool_or, col, expr, lit, struct

from vitrine.load.upserts import deactivate
from vitrine.operators.joins import null_safe_join
from vitrine.operators.rows import union_by_name
from vitrine.schemas import ROW_ORDER, Table
from vitrine.sources.scratch import Workspace
from vitrine.sources.store import Store, Write, conform_to_schema, partition_column


class WritePlanner:
    """Plans the writes for one commit. Change sets must have one row per key, with `run_ts`, `run_id` and `seq`."""

    def __init__(self, store: Store):
        self._store = store
        self._work = Workspace(store.spark, drops_shuffles=False)

    def overwrite_days(
        self, table: Table, changes: DataFrame, days: Collection[date]
    ) -> Write:
        """Upsert changes that fall on `days` and are known to be newer than all stored rows."""
        table = table.traced
        changes = self._work.table(conform_to_schema(changes, table))
        return Write(
            table,
            _apply_changes(self._store.read(table, days), changes, table),
            "partitions",
        )

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        days: Collection[date] | None = None,
        missed_at: Column | None = None,
    ) -> Write:
        """Upsert changes unless the stored row for their key is newer. For a daily table, only `days` are read.

        If `missed_at` is given, active listings without a change are soft-deleted as of that time.
        """
        table = table.traced
        changes = self._work.table(conform_to_schema(changes, table))
        stored = self._store.read(table, days)
        order = struct(*ROW_ORDER)
        joined = null_safe_join(
            stored, changes.select(*table.key, order.alias("_order")), table.key, "left"
        )
        joined = joined.withColumns(
            {"is_touched": col("_order").isNotNull(), "is_newer": order > col("_order")}
        )

        moves = _find_partition_moves(table, joined, changes, missed_at)
        affected = {
            partition
            for move in moves
            if move.is_touched
            for partition in (move.source, move.target)
        }
        if any(move.is_newer for move in moves):
            changes = null_safe_join(
                changes,
                joined.filter("is_newer").select(*table.key),
                table.key,
                "left_anti",
            )

        partitioning_matches = (
            not self._store.has(table)
            or self._store.table(table.name).partition == table.partition
        )
        existing = self._store.read(table, affected if partitioning_matches else None)
        merged = _apply_changes(
            existing if missed_at is None else deactivate(existing, missed_at),
            changes,
            table,
        )
        unaffected = (
            {move.source for move in moves} - affected if days is None else None
        )
        return (
            Write(table, merged, "partitions", affected, unaffected)
            if partitioning_matches
            else Write(table, merged)
        )

    def release(self) -> None:
        """Release the materialized change sets. Call this after their writes have run."""
        self._work.keep_only()


def _find_partition_moves(
    table: Table, stored: DataFrame, changes: DataFrame, missed_at: Column | None
) -> list[Row]:
    """Collect the rows' (`source`, `target`) partition pairs in one scan. There are at most two per month or day.

    Each pair flags whether any of its rows change (`is_touched`) and any stored row is newer than its change (`is_newer`).
    """
    partition = partition_column(table)
    stored = stored.withColumn("source", partition)
    if missed_at is not None:
        stored = deactivate(
            stored.withColumn("is_touched", expr("is_touched OR is_active")), missed_at
        )
    rows = union_by_name(
        [stored, changes.withColumns({"source": partition, "is_touched": lit(True)})]
    )
    flags = (bool_or(name).alias(name) for name in ("is_touched", "is_newer"))
    return rows.groupBy("source", partition.alias("target")).agg(*flags).collect()


def _apply_changes(stored: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Upsert without a size check: Spark knows the size of materialized changes and broadcasts small key sets."""
    return union_by_name(
        [
            null_safe_join(stored, changes.select(*table.key), table.key, "left_anti"),
            changes,
        ]
    )
