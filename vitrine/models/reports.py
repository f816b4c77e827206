"""Summary reports on the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    map_from_arrays,
    posexplode,
)

from vitrine.functions.regions import region_or_other
from vitrine.models.staging import active_listings
from vitrine.operators.ranking import top_k_rows
from vitrine.operators.rows import union_by_name
from vitrine.schemas import DAY, ID, Table


def store_counts(
    listings: DataFrame, prices: DataFrame, stats: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row with counts of each table's rows, active listings and active listings with prices."""
    count_dfs = [
        listings.agg(
            count("*").alias("total"),
            count_if("is_active").alias("active"),
            count_if(col("is_active") & col("prices_raw.price").isNotNull()).alias(
                "price_collected"
            ),
        ),
        history.agg(count("*").alias("history")),
        prices.agg(count("*").alias("prices")),
        stats.agg(count("*").alias("stats_records")),
    ]
    count_columns = (
        "total",
        "active",
        "history",
        "prices",
        "stats_records",
        "price_collected",
    )
    return union_by_name(count_dfs).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def top_regions(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` regions with the most active listings. Listings without a region form a separate group."""
    region_counts = (
        active_listings(listings)
        .groupBy("location")
        .agg(count("*").alias("listing_count"))
    )
    top = top_k_rows(
        region_counts, [desc("listing_count"), asc_nulls_last("location")], k
    )
    return top.withColumn("location", region_or_other(col("location")))


def top_weekly(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` active listings with the best weekly rank."""
    ranked = (
        active_listings(listings)
        .filter("week_rank IS NOT NULL")
        .select(ID, "title", "week_rank")
    )
    return top_k_rows(ranked, ["week_rank", ID], k)


def summarize_store(
    listings: DataFrame, prices: DataFrame, stats: DataFrame, history: DataFrame
) -> DataFrame:
    """Combine table counts, top regions and the weekly top five into one report."""
    counts = store_counts(listings, prices, stats, history)
    count_map = map_from_arrays(lit(counts.columns), array(*counts.columns))
    sections = [
        counts.select(posexplode(count_map)).selectExpr(
            "'count' section", "pos + 1 position", "key label", "value"
        ),
        top_regions(listings).selectExpr(
            "'region' section", "position", "location label", "listing_count value"
        ),
        top_weekly(listings).selectExpr(
            "'weekly' section", "position", f"{ID} label", "title", "week_rank value"
        ),
    ]
    return union_by_name(sections).select(
        "section", "position", "label", "title", "value"
    )


def count_rows_per_listing(
    listings: DataFrame,
    prices: DataFrame,
    stats: DataFrame,
    history: DataFrame,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Return each listing's state with its row counts in the three child tables and any `extra_tables`."""
    child_tables = {
        "price_rows": prices,
        "stats_days": stats,
        "history_days": history,
    } | extra_tables
    flagged = union_by_name(
        df.select(ID, lit(True).alias(name)) for name, df in child_tables.items()
    )
    counts = flagged.groupBy(ID).agg(
        *(count(name).alias(name) for name in child_tables)
    )
    state = listings.select(
        ID, "title", "location", "week_rank", "is_active", "updated_at"
    )
    return state.join(counts, ID, "left").fillna(0, list(child_tables))


def summarize_table_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows and distinct listings per table, broken down by day for the daily tables."""
    return union_by_name(
        df.groupBy(
            lit(table.name).alias("table_name"),
            (col(DAY) if DAY in table.types else lit(None).cast("date")).alias(DAY),
        ).agg(count("*").alias("row_count"), count_distinct(ID).alias("listing_count"))
        for table, df in tables.items()
    )
