"""Staging models: the raw tables cleaned and enriched row by row, without any shuffle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitrine.functions import prices, text
from vitrine.functions.audience import audience_labels, rate_or_zero
from vitrine.functions.listings import is_running, lifecycle_columns
from vitrine.schemas import AGE_RATES, DAY, ID, RATES

LISTING_COLUMNS = """
    exhibition_id title_cleaned title_raw venue location address latitude longitude
    start_date end_date duration_days is_currently_on is_ended days_remaining hours notice
    age_limit category genre day_rank week_rank month_rank rank_text
    price_min price_max price_options_count has_discount prices_raw
    image_url detail_url is_active crawled_at updated_at
""".split()

PRICE_COLUMNS = """
    exhibition_id seat_grade_name price_grade_name price_type_name price_type_code sales_price
    origin_price_calc discount_rate is_discount discount_amount discount_rate_calc crawled_at
""".split()

STATS_COLUMNS = [ID, DAY, "top_age_group", *RATES, "gender_dominant", "crawled_at"]


def active_listings(listings: DataFrame) -> DataFrame:
    """Return the listings present in the latest crawl, regardless of their dates."""
    return listings.filter("is_active")


def running_listings(listings: DataFrame, as_of: date) -> DataFrame:
    """Return the active listings whose date range includes `as_of`."""
    return listings.filter(is_running(as_of))


def publish_running_view(listings: DataFrame, as_of: date) -> DataFrame:
    """Register the running listings as the temp view `running_listings`, and return that view."""
    running_listings(listings, as_of).createOrReplaceTempView("running_listings")
    return listings.sparkSession.table("running_listings")


def stage_listings(listings: DataFrame, as_of: date) -> DataFrame:
    """Return listings with cleaned text, their lifecycle state on `as_of` and current price metrics."""
    price_options = col("prices_raw")
    derived = {
        "title_cleaned": text.clean_title(col("title")),
        "title_raw": col("title"),
        "hours": text.clean_hours(col("hours")),
        "notice": text.clean_notice(col("notice")),
        "rank_text": col("rank"),
        "price_min": prices.lowest_price(price_options),
        "price_max": prices.highest_price(price_options),
        "price_options_count": prices.paid_option_count(price_options),
        "has_discount": prices.has_discount_option(price_options),
    }
    return listings.withColumns(derived | lifecycle_columns(as_of)).select(
        LISTING_COLUMNS
    )


def stage_prices(price_rows: DataFrame) -> DataFrame:
    """Return paid price options with their corrected list price and discount."""
    return (
        price_rows.filter("sales_price > 0")
        .withColumns(prices.discount_metrics())
        .select(PRICE_COLUMNS)
    )


def stage_stats(stats: DataFrame) -> DataFrame:
    """Return audience snapshots with null age rates filled with 0, plus the dominant age group and gender."""
    filled_rates = {name: rate_or_zero(name) for name in AGE_RATES}
    return stats.withColumns(filled_rates | audience_labels()).select(STATS_COLUMNS)
