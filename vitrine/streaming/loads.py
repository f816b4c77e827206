"""Streaming jobs that incrementally update stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from vitrine.load.batches import filter_loadable_rows
from vitrine.load.rewrites import WritePlanner
from vitrine.load.upserts import build_child_changes
from vitrine.plans.daily import run_daily
from vitrine.schemas import BATCH_PRICES, ID, PRICES, RUNS
from vitrine.sources.store import Store
from vitrine.streaming.runner import run_available_now, read_stream

# Approximate micro-batch size for a backlog of price rows. Splitting is safe because merge order does not matter.
PRICE_BYTES_PER_BATCH = 64 << 30


def apply_new_runs(store: Store, markers_dir: str, data_dir: str) -> None:
    """Run the daily job for each crawl whose marker has arrived.

    Markers are streamed instead of responses because deactivation needs a complete run. The load log
    keeps processing idempotent when a marker is redelivered or replayed.
    """
    markers = read_stream(store.spark, markers_dir, RUNS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_daily(store, data_dir, batch_df.distinct())

    run_available_now(
        markers.writeStream.foreachBatch(process_batch), store, "daily_runs"
    )


def merge_new_prices(store: Store, landing_dir: str, runs: DataFrame) -> None:
    """Upsert incoming price rows from the given runs into the price table.

    Conflicts are resolved by load order rather than arrival order, so a late or replayed row never
    overwrites a newer one.
    """
    price_stream = read_stream(
        store.spark, landing_dir, BATCH_PRICES, maxBytesPerTrigger=PRICE_BYTES_PER_BATCH
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        planner = WritePlanner(store)
        store.commit(
            [
                planner.merge(
                    PRICES,
                    build_child_changes(filter_loadable_rows(batch_df, runs), PRICES),
                )
            ]
        )
        planner.release()

    run_available_now(
        price_stream.writeStream.foreachBatch(upsert_batch), store, "price_upserts"
    )


def compute_price_totals(prices: DataFrame) -> DataFrame:
    """Aggregate price rows per listing, to reconcile a streamed table with a batch-loaded one."""
    positive_price = when(col("sales_price") > 0, col("sales_price"))
    return prices.groupBy(ID).agg(
        count("*").alias("price_rows"),
        F.min(positive_price).alias("price_min"),
        F.max(positive_price).alias("price_max"),
        zeroifnull(F.sum("sales_price")).alias("price_total"),
        F.max("crawled_at").alias("last_crawled_at"),
    )
