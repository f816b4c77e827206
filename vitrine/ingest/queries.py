"""Entry points that run each ingest step on a directory of landed feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from vitrine.defaults import PAGE_LIMIT
from vitrine.functions.prices import encode_options
from vitrine.functions.regions import classify_region
from vitrine.ingest import crawl, details, list_pages, prices, responses
from vitrine.load.batches import save_batch
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    LIST_PAGES,
    RESPONSES,
    Table,
)
from vitrine.sources.scratch import checkpoint
from vitrine.sources.store import Store, write_and_read
from vitrine.sources.tables import read_table


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detail responses partitioned by outcome, and flag the latest usable response per request."""
    outcomes = responses.response_outcomes(read_table(spark, data_dir, RESPONSES))
    outcomes_table = Table.like(
        "response_outcomes", outcomes.schema, partition="outcome"
    )
    return responses.flag_chosen_responses(write_and_read(outcomes_table, outcomes))


def cut_list_pages(
    spark: SparkSession, data_dir: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return each crawl's usable list pages with their item counts."""
    pages = list_pages.select_usable_pages(
        read_table(spark, data_dir, LIST_PAGES), page_limit
    )
    return pages.withColumn("item_count", array_size("items")).drop("items")


def parse_list_items(
    spark: SparkSession, data_dir: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the listings discovered by each crawl."""
    return list_pages.parse_list_items(
        read_table(spark, data_dir, LIST_PAGES), page_limit
    )


def parse_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse summaries into one typed row per crawl and listing."""
    return details.parse_summaries(read_table(spark, data_dir, RESPONSES))


def split_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the opening hours and notice from each listing's HTML description."""
    return details.split_templates(read_table(spark, data_dir, RESPONSES))


def parse_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's ticket sale open and close timestamps."""
    return details.parse_sale_times(read_table(spark, data_dir, RESPONSES))


def parse_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one address and coordinate pair per crawl and place."""
    return details.parse_places(read_table(spark, data_dir, RESPONSES))


def classify_place_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each place's region from its address."""
    region = classify_region(col("address")).alias("region")
    return parse_places(spark, data_dir).select(
        "run_id", "place_code", "address", region
    )


def parse_best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the list price and discount rate per grade, with each listing's fallback rate."""
    return prices.parse_best_prices(read_table(spark, data_dir, RESPONSES))


def flatten_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the price feed into one row per option, without imputation."""
    return prices.price_rows(
        prices.parse_price_lists(read_table(spark, data_dir, RESPONSES))
    )


def _build_listed_price_lists(feeds: crawl.Feeds) -> DataFrame:
    return crawl.filter_to_listed_ids(
        crawl.build_price_lists(feeds.responses),
        list_pages.parse_list_items(feeds.pages),
    )


def nest_price_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled listing's imputed price options as an ordered array and as a JSON string."""
    price_lists = checkpoint(
        _build_listed_price_lists(crawl.read_feeds(spark, data_dir))
    )
    nested = prices.nest_prices(price_lists.filter(array_size("options") > 0))
    return nested.withColumn("prices_json", encode_options(col("prices_raw")))


def _write_batch_table(table: Table, df: DataFrame) -> DataFrame:
    [written] = save_batch(
        Store.scratch(df.sparkSession), {table: crawl.add_sequence_column(df)}
    )
    return written.drop("seq")


def crawl_batch_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing records of every landed crawl for the load step, and return them."""
    feeds = crawl.read_feeds(spark, data_dir)
    return _write_batch_table(
        BATCH_LISTINGS,
        crawl.assemble_listings(*crawl.decode_listing_feeds(feeds), feeds.runs),
    )


def crawl_batch_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed price rows of every landed crawl for the load step, and return them."""
    return _write_batch_table(
        BATCH_PRICES,
        prices.price_rows(_build_listed_price_lists(crawl.read_feeds(spark, data_dir))),
    )


def crawl_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audience stats of every landed crawl for the load step, and return them."""
    feeds = crawl.read_feeds(spark, data_dir)
    stats = crawl.filter_to_listed_ids(
        details.parse_booking_stats(feeds.responses),
        list_pages.parse_list_items(feeds.pages),
    )
    return _write_batch_table(BATCH_STATS, stats)
