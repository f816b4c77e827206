"""Merge rules for the raw tables.

Every function accepts rows from any number of runs and returns the same result as applying the runs
sequentially, so a backlog costs one rewrite per table instead of one per run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vitrine.load.batches import conform_child_rows, conform_listings
from vitrine.operators.merge import preserve_existing_values, upsert
from vitrine.operators.rows import keep_last, union_by_name
from vitrine.schemas import DAY, ID, LISTINGS, PRICES, ROW_ORDER, RUN_ORDER, Table
from vitrine.sources.store import Store, Write

# Columns that are set when a listing is inserted and never updated.
INSERT_ONLY_COLUMNS = ("longitude", "latitude")


def build_listing_changes(
    stored: DataFrame,
    rows: DataFrame,
    preserved_columns: Sequence[str] = INSERT_ONLY_COLUMNS,
) -> DataFrame:
    """Return the latest conformed record per listing, with the coordinates that its first run would insert.

    Existing listings retain their stored values for `preserved_columns`.
    """
    update_columns = [
        name for name in rows.columns if name not in (ID, *INSERT_ONLY_COLUMNS)
    ]
    last_row_of_first_run = struct(*RUN_ORDER, bitwise_not("seq"))
    deduplicated = rows.groupBy(ID).agg(
        max_by(struct(*update_columns), struct(*ROW_ORDER)).alias("_last"),
        min_by(struct(*INSERT_ONLY_COLUMNS), last_row_of_first_run).alias("_first"),
    )
    return preserve_existing_values(
        conform_listings(deduplicated.select(ID, "_last.*", "_first.*")),
        stored,
        ID,
        preserved_columns,
    )


def build_late_listing_changes(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Build listing changes for late-arriving runs, which are too stale to show what is currently on sale.

    These changes neither activate nor deactivate a listing, and never move its `updated_at` backwards.
    """
    inactive_rows = rows.withColumn("is_active", lit(False))
    return build_listing_changes(
        stored, inactive_rows, [*INSERT_ONLY_COLUMNS, "is_active", "updated_at"]
    ).withColumns(
        {
            "is_active": col("is_active").eqNullSafe(True),
            "updated_at": greatest("updated_at", "run_ts"),
        }
    )


def build_child_changes(rows: DataFrame, table: Table) -> DataFrame:
    """Return the latest conformed row per key for the price, stats or history table, with its ordering columns."""
    dated = rows.withColumnRenamed("as_of", DAY)
    required_columns = [
        name for name in dated.columns if name in (*table.columns, *ROW_ORDER)
    ]
    return conform_child_rows(
        keep_last(dated.select(required_columns), table.key, ROW_ORDER), table
    )


def upsert_listings(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert new listings and update existing ones, preserving their coordinates."""
    return upsert(stored, build_listing_changes(stored, rows), LISTINGS.key)


def upsert_prices(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert or update price options. Options that are no longer offered are retained."""
    return upsert(stored, build_child_changes(rows, PRICES), PRICES.key)


def plan_daily_upsert(store: Store, table: Table, changes: DataFrame) -> Write:
    """Plan an upsert into a daily table that reads and rewrites only the affected date partitions.

    The dates are collected to the driver; there is at most one per run.
    """
    days = [row[DAY] for row in changes.select(DAY).distinct().collect()]
    return Write(
        table, upsert(store.read(table, days), changes, table.key), "partitions"
    )


def deactivate(listings: DataFrame, missed_at: Column) -> DataFrame:
    """Soft-delete active listings where `missed_at`, the timestamp of a run they were missing from, is not null."""
    should_deactivate = col("is_active") & missed_at.isNotNull()
    return listings.withColumns(
        {
            "is_active": when(should_deactivate, False).otherwise(col("is_active")),
            "updated_at": when(should_deactivate, missed_at).otherwise(
                col("updated_at")
            ),
        }
    )


def find_missing_listings(stored: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Return the active listings missing from a single run, with its timestamp. An empty run yields no rows."""
    missing = stored.filter("is_active").join(
        run_rows.select(ID).distinct(), ID, "left_anti"
    )
    return missing.withColumn(
        "missed_at", run_rows.agg(F.max("run_ts")).scalar()
    ).filter("missed_at IS NOT NULL")


def mark_inactive(stored: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Soft-delete the listings missing from a single run. An empty run is a no-op."""
    run_ts = run_rows.agg(F.max("run_ts")).scalar()
    flagged = stored.join(
        run_rows.select(ID, lit(True).alias("_seen")).distinct(), ID, "left"
    )
    return deactivate(flagged, when(col("_seen").isNull(), run_ts)).drop("_seen")


def count_deactivations(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the active listings that each run soft-deletes. `rows` must include `run_no`, the 1-based run number."""
    is_active = max_by(coalesce("is_active", lit(True)), "seq").alias("is_active")
    states_by_run = union_by_name(
        [
            stored.filter("is_active").select(ID, lit(0).alias("run_no"), "is_active"),
            rows.groupBy(ID, "run_no").agg(is_active),
        ]
    )
    next_run_no = col("run_no") + 1
    is_in_next_run = (
        lead("run_no")
        .over(Window.partitionBy(ID).orderBy("run_no"))
        .eqNullSafe(next_run_no)
    )
    deactivations = states_by_run.withColumn("_seen_next", is_in_next_run).filter(
        "is_active AND NOT _seen_next"
    )
    return deactivations.groupBy(next_run_no.alias("run_no")).agg(
        count("*").alias("deactivated")
    )
