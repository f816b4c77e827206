"""Analytics queries over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import audience, market, places, pricing, ranks, shows
from vitrine.analytics.dimensions import get_listing_segments
from vitrine.defaults import AS_OF
from vitrine.models.queries import stage_listings, stage_prices
from vitrine.schemas import HISTORY, LISTINGS, STATS
from vitrine.sources.tables import read_table, read_tables


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's weekly rank over time, with its change, running best and 7-day moving average."""
    return ranks.rank_movement(read_table(spark, data_dir, HISTORY))


def weekly_top_climbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings with the largest rank gain per region and week."""
    return ranks.weekly_top_climbers(*read_tables(spark, data_dir, LISTINGS, HISTORY))


def top_rank_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's streaks of consecutive crawl days in the weekly top ten."""
    return ranks.top_rank_streaks(read_table(spark, data_dir, HISTORY))


def catalog_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped listings per crawl day."""
    return ranks.catalog_turnover(read_table(spark, data_dir, HISTORY))


def category_popularity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each category's rankings over the trailing four weeks."""
    return ranks.category_popularity(
        *read_tables(spark, data_dir, LISTINGS, HISTORY), as_of
    )


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price ranges with their validity periods."""
    return pricing.price_versions(read_table(spark, data_dir, HISTORY))


def price_option_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price options added, removed or repriced between snapshots."""
    return pricing.price_option_changes(read_table(spark, data_dir, HISTORY))


def price_cut_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily rank in the week before and after each price cut."""
    return pricing.price_cut_rank_effect(read_table(spark, data_dir, HISTORY))


def discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount types across categories."""
    return pricing.discount_profile(
        read_table(spark, data_dir, LISTINGS), stage_prices(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ticket price quantiles per region and month."""
    return pricing.price_quantiles(*read_tables(spark, data_dir, LISTINGS, HISTORY))


def audience_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's rank and price to the latest audience stats as of that day."""
    return audience.audience_as_of(*read_tables(spark, data_dir, HISTORY, STATS))


def audience_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each listing's audience demographics since its first snapshot."""
    return audience.audience_shift(read_table(spark, data_dir, STATS))


def audience_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audience demographics by region and category."""
    return audience.audience_by_segment(*read_tables(spark, data_dir, LISTINGS, STATS))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category mix, ranks and prices across seasons."""
    listings, history = read_tables(spark, data_dir, LISTINGS, HISTORY)
    return market.seasonal_trends(
        get_listing_segments(listings), history, by="category"
    )


def daily_running_by_region(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count opening, running and closing exhibitions per region and day."""
    return market.daily_running_by_region(read_table(spark, data_dir, LISTINGS), as_of)


def approx_listing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listing count per region over the trailing four weeks."""
    return market.approx_listing_reach(*read_tables(spark, data_dir, LISTINGS, HISTORY))


def venue_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy metrics for each venue."""
    return places.venue_occupancy(read_table(spark, data_dir, LISTINGS))


def nearby_running(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each running exhibition's three nearest neighbors within walking distance."""
    return places.nearby_running(read_table(spark, data_dir, LISTINGS), as_of)


def venue_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster venue locations into districts by transitively linking nearby locations."""
    return places.venue_districts(read_table(spark, data_dir, LISTINGS))


def link_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into shows by shared titles or poster URLs."""
    return shows.link_relistings(read_table(spark, data_dir, LISTINGS))


def match_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match pairs of listings that are likely to be the same show."""
    return shows.match_similar_listings(read_table(spark, data_dir, LISTINGS))
