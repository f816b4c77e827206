"""Combine a crawl's six feeds into a batch for the load step."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from vitrine.defaults import PAGE_LIMIT
from vitrine.functions.regions import classify_region
from vitrine.functions.text import non_empty
from vitrine.ingest import details, prices
from vitrine.ingest.list_pages import parse_list_items
from vitrine.ingest.prices import LISTING_KEY
from vitrine.load.batches import Batch, save_batch
from vitrine.operators.joins import skew_join
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    ID,
    LIST_PAGES,
    RESPONSES,
)
from vitrine.session import run_concurrently, setting
from vitrine.sources.scratch import Workspace, working_table
from vitrine.sources.store import Store
from vitrine.sources.tables import read_runs, read_tables

# Columns present in both the list and summary feeds. Non-empty summary values take precedence.
_SHARED_TEXT_COLUMNS = ("title", "venue", "category", "age_limit", "rank", "image_url")
_SHARED_DATE_COLUMNS = ("start_date", "end_date")

_DETAIL_FEEDS = ("summary", "place", "prices", "best_prices", "booking")


@dataclass(frozen=True)
class Feeds:
    """A set of crawl runs with their landed list pages and detail responses."""

    runs: DataFrame
    pages: DataFrame
    responses: DataFrame


def read_feeds(
    spark: SparkSession, data_dir: str, run_ids: Sequence[int] | None = None
) -> Feeds:
    """Read the feeds for the given runs, defaulting to all runs whose responses have fully landed."""
    landed_dfs = read_tables(spark, data_dir, LIST_PAGES, RESPONSES)
    if run_ids is not None:
        return Feeds(
            *(
                df.filter(col("run_id").isin(*run_ids))
                for df in (read_runs(spark, data_dir), *landed_dfs)
            )
        )
    runs = read_runs(spark, data_dir, "landed")
    return Feeds(runs, *(df.join(runs, "run_id", "left_semi") for df in landed_dfs))


def filter_to_listed_ids(df: DataFrame, list_items: DataFrame) -> DataFrame:
    """Keep only rows whose listing ID appears in the list items of the same run."""
    return df.join(list_items, LISTING_KEY, "left_semi")


def build_price_lists(responses: DataFrame) -> DataFrame:
    return prices.impute_price_lists(
        prices.parse_price_lists(responses), prices.parse_best_prices(responses)
    )


def build_summaries_with_places(responses: DataFrame) -> DataFrame:
    """Join summaries to place addresses and coordinates. A place with many listings can skew the join."""
    parsed_dfs = (details.parse_summaries(responses), details.parse_places(responses))
    summaries, places = run_concurrently(
        responses.sparkSession, [partial(working_table, df) for df in parsed_dfs]
    )
    return skew_join(
        summaries,
        places.filter("place_code != ''"),
        ["run_id", "place_code"],
        "left",
        spread_by=[ID],
    )


def decode_listing_feeds(feeds: Feeds, page_limit: int = PAGE_LIMIT) -> list[DataFrame]:
    """Build the inputs to `assemble_listings`: list items, summaries with places, and imputed price lists."""
    return run_concurrently(
        feeds.pages.sparkSession,
        [
            lambda: working_table(parse_list_items(feeds.pages, page_limit)),
            lambda: build_summaries_with_places(feeds.responses),
            lambda: working_table(build_price_lists(feeds.responses)),
        ],
    )


def assemble_listings(
    list_items: DataFrame, summaries: DataFrame, price_lists: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build one record per run and listed ID, even if its detail requests failed.

    The region is derived from the address when present, otherwise taken from the list item.
    If the result is null, it is derived from the venue name.
    """
    shared_columns = (*_SHARED_TEXT_COLUMNS, *_SHARED_DATE_COLUMNS)
    coalesced = {
        name: coalesce(non_empty(col(name)), f"listed_{name}")
        for name in _SHARED_TEXT_COLUMNS
    }
    coalesced |= {
        name: coalesce(name, f"listed_{name}") for name in _SHARED_DATE_COLUMNS
    }
    address = col("address")
    region = when(address != "", classify_region(address)).otherwise(col("location"))
    return (
        list_items.withColumnsRenamed(
            {name: f"listed_{name}" for name in shared_columns}
        )
        .join(summaries, LISTING_KEY, "left")
        .join(prices.nest_prices(price_lists), LISTING_KEY, "left")
        .join(runs.select("run_id", col("run_ts").alias("crawled_at")), "run_id")
        .withColumns(coalesced)
        .withColumns(
            {
                "location": coalesce(region, classify_region(col("venue"))),
                "is_active": lit(True),
            }
        )
        .select([name for name in BATCH_LISTINGS.columns if name != "seq"])
    )


def add_sequence_column(df: DataFrame) -> DataFrame:
    """Add `seq`, which orders duplicate keys during a load. Only price options can have duplicates within a run."""
    return df.withColumn(
        "seq", col("option_no") if "option_no" in df.columns else lit(1)
    )


@contextmanager
def _partition_by_feed(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the responses partitioned by feed, so each parser scans only its own feed's files.

    If not already partitioned, they are copied in one scan to a working table that is dropped on exit.
    """
    if all("/feed=" in path for path in responses.inputFiles()):
        yield responses
        return
    spark = responses.sparkSession
    workspace = Workspace(spark, drops_shuffles=False)
    partitioned = workspace.split(
        responses.filter(col("feed").isin(*_DETAIL_FEEDS)).drop(
            "fetched_at", "landed_at"
        ),
        "feed",
    )
    # Each task sorts every row it reads from its feed, so divide the split size by the number of feeds.
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        // len(_DETAIL_FEEDS)
    )
    try:
        with setting(
            spark, "spark.sql.files.maxPartitionBytes", str(max_partition_bytes)
        ):
            yield partitioned
    finally:
        workspace.keep_only()


def build_batch(store: Store, feeds: Feeds, page_limit: int = PAGE_LIMIT) -> Batch:
    """Parse the feeds concurrently, once each, and write the listing, price and stats rows to the store."""
    with _partition_by_feed(feeds.responses) as responses:
        list_items, summaries, price_lists = decode_listing_feeds(
            replace(feeds, responses=responses), page_limit
        )
        dfs_by_table = {
            BATCH_LISTINGS: assemble_listings(
                list_items, summaries, price_lists, feeds.runs
            ),
            BATCH_PRICES: prices.price_rows(
                filter_to_listed_ids(price_lists, list_items)
            ),
            BATCH_STATS: filter_to_listed_ids(
                details.parse_booking_stats(responses), list_items
            ),
        }
        return Batch(
            *save_batch(
                store,
                {table: add_sequence_column(df) for table, df in dfs_by_table.items()},
            )
        )
