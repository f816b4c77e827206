"""Staging models, marts and reports over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine.defaults import AS_OF
from vitrine.functions import text
from vitrine.models import reports, staging
from vitrine.schemas import ID, LISTINGS, PRICES, RAW_TABLES, STATS
from vitrine.sources.tables import read_table, read_tables


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's title with its leading sales tag removed, alongside the raw title."""
    cleaned = text.clean_title(col("title")).alias("title_cleaned")
    return read_table(spark, data_dir, LISTINGS).select(
        ID, cleaned, col("title").alias("title_raw")
    )


def clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup, headings, bullets and footnotes from each listing's opening hours."""
    return read_table(spark, data_dir, LISTINGS).select(
        ID, text.clean_hours(col("hours")).alias("hours")
    )


def clean_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup, tags and decorative symbols from each listing's notice."""
    return read_table(spark, data_dir, LISTINGS).select(
        ID, text.clean_notice(col("notice")).alias("notice")
    )


def running_listings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Register and return the temp view of listings that are running on `as_of`."""
    return staging.publish_running_view(read_table(spark, data_dir, LISTINGS), as_of)


def stage_listings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return listings with cleaned text, lifecycle flags and price metrics."""
    return staging.stage_listings(read_table(spark, data_dir, LISTINGS), as_of)


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid price options with their list price and discount."""
    return staging.stage_prices(read_table(spark, data_dir, PRICES))


def stage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience snapshots with their dominant age group and gender."""
    return staging.stage_stats(read_table(spark, data_dir, STATS))


def store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four raw tables."""
    return reports.store_counts(*read_tables(spark, data_dir, *RAW_TABLES))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five regions with the most active listings."""
    return reports.top_regions(read_table(spark, data_dir, LISTINGS))


def top_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five active listings with the best weekly rank."""
    return reports.top_weekly(read_table(spark, data_dir, LISTINGS))
