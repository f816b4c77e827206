"""Price history and discount analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    percentile,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from vitrine.analytics.dimensions import (
    preceding_snapshots_window,
    get_listing_segments,
    snapshot_window,
)
from vitrine.functions.prices import highest_price, lowest_price
from vitrine.operators.joins import skew_join, null_safe_join
from vitrine.operators.quantiles import percentiles
from vitrine.schemas import DAY, ID
from vitrine.sources.scratch import checkpoint

OPTION_KEY = ("seat_grade", "name", "type")
PERCENTILES = {"p10": 10, "p50": 50, "p90": 90}


def price_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price range. Failed fetches are ignored."""
    options = col("prices_raw")
    bounds = struct(
        lowest_price(options).alias("price_min"),
        highest_price(options).alias("price_max"),
    )
    snapshots = history.filter(options["price"].isNotNull()).select(
        ID, DAY, bounds.alias("bounds")
    )
    versions = (
        snapshots.withColumn(
            "is_new", ~col("bounds").eqNullSafe(lag("bounds").over(snapshot_window()))
        )
        .withColumn(
            "version_no", count_if("is_new").over(snapshot_window()).cast("int")
        )
        .groupBy(ID, "version_no", "bounds.price_min", "bounds.price_max")
        .agg(F.min(DAY).alias("valid_from"), count("*").alias("snapshot_count"))
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy(ID).orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        ID,
        "version_no",
        "price_min",
        "price_max",
        "valid_from",
        valid_to,
        "snapshot_count",
    )


def price_option_changes(history: DataFrame) -> DataFrame:
    """Return price options added, withdrawn or repriced between a listing's consecutive snapshots.

    Most snapshots match the previous day's, so whole arrays are compared first and only changed ones are exploded.
    """

    def tag_options(options_col: str, is_old: bool) -> Column:
        return transform(
            options_col, lambda option: option.withField("is_old", lit(is_old))
        )

    lag_cols = {
        "previous": lag("prices_raw").over(snapshot_window()),
        "previous_date": lag(DAY).over(snapshot_window()),
    }
    changed = (
        history.filter("prices_raw IS NOT NULL")
        .withColumns(lag_cols)
        .filter("prices_raw != previous")
    )
    old_and_new_options = concat(
        tag_options("previous", True), tag_options("prices_raw", False)
    )
    price_diffs = (
        changed.select(ID, DAY, "previous_date", inline(old_and_new_options))
        .groupBy(ID, DAY, *OPTION_KEY, "previous_date")
        .agg(
            F.min(when(col("is_old"), col("price"))).alias("old_price"),
            F.min(when(~col("is_old"), col("price"))).alias("new_price"),
        )
        .filter("old_price IS DISTINCT FROM new_price")
    )
    change_type = (
        when(isnull("old_price"), "added")
        .when(isnull("new_price"), "withdrawn")
        .otherwise("repriced")
    )
    return price_diffs.select(
        ID,
        DAY,
        *OPTION_KEY,
        "previous_date",
        change_type.alias("change"),
        "old_price",
        "new_price"
    )


def price_cut_rank_effect(history: DataFrame, days: int = 7) -> DataFrame:
    """Compare mean daily rank before and after each entry price cut. The cut date falls in the after window."""
    before_window = snapshot_window().rangeBetween(-days, -1)
    after_window = snapshot_window().rangeBetween(0, days - 1)
    snapshots = history.select(
        ID, DAY, "day_rank", lowest_price(col("prices_raw")).alias("new_price")
    )
    return snapshots.select(
        ID,
        col(DAY).alias("cut_date"),
        last("new_price", ignorenulls=True)
        .over(preceding_snapshots_window())
        .alias("old_price"),
        "new_price",
        count("day_rank").over(before_window).alias("days_before"),
        avg("day_rank").over(before_window).alias("mean_rank_before"),
        count("day_rank").over(after_window).alias("days_after"),
        avg("day_rank").over(after_window).alias("mean_rank_after"),
    ).filter("new_price < old_price")


def discount_profile(listings: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Summarize discounts by category and type. The mean weights listings equally, regardless of option count."""
    group_cols = ["category", "price_type_name"]
    rate = col("discount_rate_calc")
    option_count = col("options")
    rates = checkpoint(
        staged_prices.filter("is_discount")
        .groupBy(ID, "price_type_name", rate)
        .agg(count("*").alias("options"), F.max("discount_amount").alias("max_amount"))
    )
    rates = skew_join(
        rates,
        get_listing_segments(listings),
        [ID],
        "inner",
        spread_by=["price_type_name", "discount_rate_calc"],
    )

    # Rates have five digits of precision, which bounds the size of the histogram used for the exact median.
    medians = rates.groupBy(*group_cols).agg(
        percentile(rate, 0.5, option_count).alias("median_rate")
    )
    per_listing = rates.groupBy(*group_cols, ID).agg(
        F.sum(option_count).alias("options"),
        F.sum(when(rate.isNull(), option_count).otherwise(0)).alias("unknown"),
        F.sum(rate * option_count).cast("double").alias("rate_sum"),
        F.max("max_amount").alias("max_amount"),
    )
    totals = per_listing.groupBy(*group_cols).agg(
        F.sum(option_count).alias("option_count"),
        count("*").alias("listing_count"),
        F.sum("unknown").alias("unknown_count"),
        avg(try_divide("rate_sum", option_count - col("unknown"))).alias(
            "mean_listing_rate"
        ),
        F.max("max_amount").alias("max_amount"),
    )
    return null_safe_join(totals, medians, group_cols, "inner").select(
        *group_cols,
        "option_count",
        "listing_count",
        "unknown_count",
        "median_rate",
        "mean_listing_rate",
        "max_amount"
    )


def price_quantiles(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute percentiles of positive ticket prices by month and region.

    Ticket prices have low cardinality, so counting each value is both exact and cheaper than a sketch.
    """
    group_cols = ["month_start", "location"]
    snapshots = history.join(get_listing_segments(listings), ID).withColumn(
        "month_start", trunc(DAY, "month")
    )
    prices = snapshots.select(
        *group_cols, explode("prices_raw.price").alias("price")
    ).filter("price > 0")
    return percentiles(prices, group_cols, "price", PERCENTILES)
