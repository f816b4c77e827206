"""Queries that run each merge rule in isolation. Input tables are not modified; results go to a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from vitrine.load import batches, upserts
from vitrine.load.batches import read_pending_rows
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    HISTORY,
    ID,
    LISTINGS,
    PRICES,
    RUN_ORDER,
    RUNS,
    STATS,
    Table,
)
from vitrine.sources.store import Store, write_and_read
from vitrine.sources.tables import read_runs, read_table, table_path


def conform_listing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every parsed listing record to the stored table's schema."""
    rows = read_table(spark, data_dir, BATCH_LISTINGS).join(
        read_runs(spark, data_dir), "run_id", "left"
    )
    return batches.conform_listings(rows).select("seq", "run_id", *LISTINGS.columns)


def batch_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each incoming batch by region."""
    counts = batches.count_listings_by_region(
        read_table(spark, data_dir, BATCH_LISTINGS)
    )
    return counts.orderBy("run_id", desc("listing_count"), "location")


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing table after merging the pending batches, without any soft deletes."""
    rows = read_pending_rows(spark, data_dir, BATCH_LISTINGS)
    return write_and_read(
        LISTINGS, upserts.upsert_listings(read_table(spark, data_dir, LISTINGS), rows)
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after merging the pending batches."""
    rows = read_pending_rows(spark, data_dir, BATCH_PRICES)
    return write_and_read(
        PRICES, upserts.upsert_prices(read_table(spark, data_dir, PRICES), rows)
    )


def _upsert_snapshots(
    spark: SparkSession, data_dir: str, table: Table, batch_table: Table
) -> DataFrame:
    store = Store.scratch(spark)
    store.adopt({table: table_path(data_dir, table)})
    changes = upserts.build_child_changes(
        read_pending_rows(spark, data_dir, batch_table), table
    )
    store.commit([upserts.plan_daily_upsert(store, table, changes)])
    return store.read(table)


def upsert_stats_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily audience table after merging the pending batches."""
    return _upsert_snapshots(spark, data_dir, STATS, BATCH_STATS)


def upsert_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rank and price history after merging the pending batches."""
    return _upsert_snapshots(spark, data_dir, HISTORY, BATCH_LISTINGS)


def _latest_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    last_run = (
        read_table(spark, data_dir, RUNS)
        .filter("status = 'parsed'")
        .orderBy(*map(desc, RUN_ORDER))
        .limit(1)
    )
    return batches.filter_loadable_rows(
        read_table(spark, data_dir, BATCH_LISTINGS), broadcast(last_run)
    )


def missing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the soft delete. Many missing listings that have not ended suggest an incomplete crawl."""
    missing = upserts.find_missing_listings(
        read_table(spark, data_dir, LISTINGS), _latest_listing_rows(spark, data_dir)
    )
    has_ended = (col("end_date") < col("missed_at").cast("date")).alias("has_ended")
    return missing.select(ID, "title", "week_rank", "end_date", "missed_at", has_ended)


def mark_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's state after soft-deleting those missing from the latest batch."""
    stored = read_table(spark, data_dir, LISTINGS)
    updated = write_and_read(
        LISTINGS, upserts.mark_inactive(stored, _latest_listing_rows(spark, data_dir))
    )
    deactivated = (
        (col("was_active") & ~col("is_active")).eqNullSafe(True).alias("deactivated")
    )
    previous_state = stored.select(ID, col("is_active").alias("was_active"))
    return updated.join(previous_state, ID).select(
        ID, "is_active", "updated_at", deactivated
    )
