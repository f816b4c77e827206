"""Grouping dimensions and window specs shared by the analytics queries."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, unix_date

from vitrine.functions.regions import region_or_other
from vitrine.functions.text import non_empty
from vitrine.schemas import DAY, ID


def get_listing_segments(listings: DataFrame) -> DataFrame:
    """Return each listing's current region and category. Empty categories become null."""
    return listings.select(
        ID,
        region_or_other(col("location")).alias("location"),
        non_empty(col("category")).alias("category"),
    )


def snapshot_window(key: str = ID) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by epoch day, so range frames count calendar days.

    With at most one row per key per day, partition size is bounded by the date range, even for hot keys.
    """
    return Window.partitionBy(key).orderBy(unix_date(DAY))


def preceding_snapshots_window() -> WindowSpec:
    return snapshot_window().rowsBetween(Window.unboundedPreceding, -1)
