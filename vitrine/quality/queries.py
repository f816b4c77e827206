"""Data quality checks and audits over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.defaults import AS_OF
from vitrine.ingest.list_pages import parse_list_items
from vitrine.load.batches import read_batch, read_pending_rows
from vitrine.quality import constraints, data_tests, feeds, reconcile
from vitrine.schemas import (
    BATCH_LISTINGS,
    ID,
    LIST_PAGES,
    LISTINGS,
    PRICES,
    RAW_TABLES,
    RESPONSES,
    Table,
)
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import read_runs, read_table, read_tables


def run_data_tests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the result of each declared test and register failing rows as the view `data_test_failures`."""
    store = Store.scratch(spark)
    report = data_tests.check_raw_tables(
        store, dict(zip(RAW_TABLES, read_tables(spark, data_dir, *RAW_TABLES))), as_of
    )
    store.read(data_tests.TEST_FAILURES).createOrReplaceTempView(
        data_tests.TEST_FAILURES.name
    )
    return report


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a batch, whether exact duplicates or conflicting records."""
    return constraints.find_duplicate_keys(read_batch(spark, data_dir))


def check_batch_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending price and stats rows whose parent listing would not exist at load time."""
    stored_listings = read_table(spark, data_dir, LISTINGS)
    return constraints.find_orphan_rows(
        read_batch(spark, data_dir),
        stored_listings,
        read_runs(spark, data_dir, "parsed"),
    )


def quarantine_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine batch rows that violate a constraint and report each invalid value."""
    return constraints.quarantine_invalid_rows(
        Store.scratch(spark), read_batch(spark, data_dir)
    )


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate a unique key, foreign key, length or not-null constraint, per listing."""
    return constraints.count_stored_violations(
        dict(zip(RAW_TABLES, read_tables(spark, data_dir, *RAW_TABLES)))
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with successful, failed or skipped requests per crawl and detail feed."""
    pages, responses = read_tables(spark, data_dir, LIST_PAGES, RESPONSES)
    return feeds.compute_feed_coverage(parse_list_items(pages), responses)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feed fields and JSON types per crawl to detect new fields and type changes."""
    return feeds.detect_schema_drift(read_table(spark, data_dir, RESPONSES))


def withdrawn_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose stored price rows include options that are no longer on sale."""
    return reconcile.find_withdrawn_prices(
        *read_tables(spark, data_dir, LISTINGS, PRICES)
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings table with missing coordinates backfilled and report the source of each pair."""
    backfilled = reconcile.backfill_coordinates(read_table(spark, data_dir, LISTINGS))
    sources = backfilled.filter("source_id IS NOT NULL").select(ID, "source_id")
    audit_table = Table.like("coordinate_sources", sources.schema)
    store = Store.scratch(spark)
    store.commit([Write(LISTINGS, backfilled), Write(audit_table, sources)])
    return (
        store.read(LISTINGS)
        .select(ID, "latitude", "longitude")
        .join(store.read(audit_table), ID, "left")
    )


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each pending batch would make to a listing's title, venue, region, category or dates."""
    stored_listings = read_table(spark, data_dir, LISTINGS)
    return reconcile.build_listing_change_log(
        stored_listings, read_pending_rows(spark, data_dir, BATCH_LISTINGS)
    )
