"""Market-wide aggregates by price band, region, category, season and day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from vitrine.analytics.dimensions import get_listing_segments, snapshot_window
from vitrine.functions.dates import date_literal, season_start
from vitrine.functions.prices import lowest_price
from vitrine.functions.regions import region_or_other
from vitrine.operators.periods import period_changes
from vitrine.operators.quantiles import exact_median
from vitrine.operators.ranking import top_k_per_group
from vitrine.schemas import DAY, ID
from vitrine.sources.scratch import checkpoint

CUBE_DIMENSIONS = ("location", "category", "price_range")

# Distinct counts use 2**14 registers, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def popularity_by_price_band(price_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return listing counts, median rank, maximum discount and the top k listings for each price band."""
    listings = checkpoint(
        price_mart.select(
            "price_range", ID, "week_rank", "has_discount", "max_discount_rate"
        )
    )
    totals = listings.groupBy("price_range").agg(
        count("*").alias("listing_count"),
        count("week_rank").alias("ranked_count"),
        count_if("has_discount").alias("discount_count"),
        F.max("max_discount_rate").alias("max_discount_rate"),
    )
    medians = exact_median(listings, ["price_range"], "week_rank", "median_week_rank")
    top_listings = top_k_per_group(
        listings.filter("week_rank IS NOT NULL"), ["price_range"], ["week_rank", ID], k
    )
    top_by_band = top_listings.groupBy("price_range").agg(
        sort_array(collect_list(struct("position", ID))).alias("leaders")
    )
    top_ids = coalesce(col("leaders")[ID], array()).alias("top_ids")
    bands = totals.join(medians, "price_range", "left").join(
        top_by_band, "price_range", "left"
    )
    count_cols = ("listing_count", "ranked_count", "discount_count")
    return bands.select(
        "price_range", *count_cols, "median_week_rank", "max_discount_rate", top_ids
    )


def seasonal_trends(
    listing_groups: DataFrame, history: DataFrame, by: str
) -> DataFrame:
    """Compute listing share, mean rank and mean entry price per season and `by` column of `listing_groups`."""
    snapshots = history.select(
        ID,
        season_start(col(DAY)).alias("season_start"),
        "week_rank",
        lowest_price(col("prices_raw")).alias("entry_price"),
    )
    measures = ("week_rank", "entry_price")
    per_listing = snapshots.groupBy(ID, "season_start").agg(
        *(F.sum(name).alias(f"{name}_sum") for name in measures),
        *(count(name).alias(f"{name}_count") for name in measures),
    )
    means = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in measures
    )
    per_group = (
        per_listing.join(listing_groups, ID)
        .groupBy("season_start", by)
        .agg(count("*").alias("listing_count"), *means)
    )

    share = col("listing_count") / F.sum("listing_count").over(
        Window.partitionBy("season_start")
    )
    season_window = Window.partitionBy(by).orderBy("season_start")
    is_consecutive = lag("season_start").over(season_window) == add_months(
        "season_start", -3
    )
    share_change = when(
        is_consecutive, col("listing_share") - lag("listing_share").over(season_window)
    ).alias("share_change")
    return per_group.withColumn("listing_share", share).select(
        "season_start",
        by,
        "listing_count",
        "listing_share",
        share_change,
        "mean_week_rank",
        "mean_entry_price",
    )


def daily_running_by_region(listings: DataFrame, as_of: date) -> DataFrame:
    """Count opening, closing and running exhibitions per region and day, up to and including `as_of`."""
    as_of_date = date_literal(as_of)
    day = col("day")
    started = listings.filter(col("start_date") <= as_of_date).withColumn(
        "location", region_or_other(col("location"))
    )
    changes = period_changes(started, "location", "start_date", "end_date").filter(
        day <= as_of_date
    )
    day_range = sequence(
        unix_date(day), unix_date(least(date_sub("next_day", 1), as_of_date))
    )
    is_change_day = col("offset") == 0
    return changes.select("*", posexplode(day_range).alias("offset", "day_no")).select(
        "location",
        date_from_unix_date("day_no").alias("day"),
        *(
            when(is_change_day, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        when(is_change_day, col("running"))
        .otherwise(col("remaining"))
        .alias("running"),
    )


def market_cube(price_mart: DataFrame) -> DataFrame:
    """Compute totals for every combination of region, category and price band.

    Listings are pre-aggregated at the finest grain, so the cube's 8x expansion applies only to aggregated rows.
    """
    pre_aggregated = (
        price_mart.withColumn("location", region_or_other(col("location")))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("listing_count"),
            count_if("is_currently_on").alias("current_count"),
            count_if("has_discount").alias("discount_count"),
            F.sum("price_min_final").alias("price_sum"),
            count("price_min_final").alias("price_count"),
            F.min("week_rank").alias("best_week_rank"),
        )
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        *(
            F.sum(name).alias(name)
            for name in ("listing_count", "current_count", "discount_count")
        ),
        try_divide(F.sum("price_sum"), F.sum("price_count")).alias("mean_price_min"),
        F.min("best_week_rank").alias("best_week_rank"),
    )
    return cube.select("level", *cube.drop("level").columns)


def approx_listing_reach(
    listings: DataFrame, history: DataFrame, days: int = 28
) -> DataFrame:
    """Count listings per region and crawl day, and estimate distinct listings over a trailing window.

    Each day is aggregated into one HyperLogLog sketch, so the window merges sketches instead of raw rows.
    """
    daily = (
        history.join(get_listing_segments(listings), ID)
        .groupBy("location", DAY)
        .agg(
            count("*").alias("listed_today"),
            hll_sketch_agg(xxhash64(ID), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    rolling_sketch = hll_union_agg("sketch").over(
        snapshot_window("location").rangeBetween(1 - days, 0)
    )
    return daily.withColumn(
        f"listed_{days}d", hll_sketch_estimate(rolling_sketch)
    ).drop("sketch")
