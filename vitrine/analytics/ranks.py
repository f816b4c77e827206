"""Rank trends and catalog turnover of listings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from vitrine.analytics.dimensions import (
    preceding_snapshots_window,
    get_listing_segments,
    snapshot_window,
)
from vitrine.functions.dates import date_literal
from vitrine.operators.joins import null_safe_join
from vitrine.operators.quantiles import exact_median
from vitrine.operators.ranking import top_k_per_group
from vitrine.schemas import DAY, ID
from vitrine.sources.scratch import checkpoint

TOP_RANK_THRESHOLD = 10


def _is_top_ranked() -> Column:
    return col("week_rank").between(1, TOP_RANK_THRESHOLD)


def _rank_gain(before_col: str, after_col: str) -> Column:
    return (col(before_col).cast("bigint") - col(after_col)).alias("rank_gain")


def rank_movement(history: DataFrame) -> DataFrame:
    """Compute each snapshot's gain over the last non-null weekly rank, running best and 7-day moving average."""
    ranked_day = when(col("week_rank").isNotNull(), col(DAY))
    with_previous_rank = history.select(
        ID,
        DAY,
        "week_rank",
        F.max(ranked_day).over(preceding_snapshots_window()).alias("previous_date"),
        last("week_rank", ignorenulls=True)
        .over(preceding_snapshots_window())
        .alias("previous_rank"),
    )
    return with_previous_rank.select(
        "*",
        _rank_gain("previous_rank", "week_rank"),
        F.min("week_rank").over(snapshot_window()).alias("best_so_far"),
        avg("week_rank")
        .over(snapshot_window().rangeBetween(-6, 0))
        .alias("mean_rank_7d"),
    )


def weekly_top_climbers(
    listings: DataFrame, history: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` listings by rank gain per calendar week and region."""
    weekly_ranks = (
        history.filter("week_rank IS NOT NULL")
        .groupBy(ID, trunc(DAY, "week").alias("week_start"))
        .agg(
            min_by("week_rank", DAY).alias("first_rank"),
            max_by("week_rank", DAY).alias("last_rank"),
        )
    )
    gains = (
        weekly_ranks.select("*", _rank_gain("first_rank", "last_rank"))
        .filter("rank_gain > 0")
        .join(get_listing_segments(listings), ID)
    )
    top_gains = top_k_per_group(
        gains, ["week_start", "location"], [desc("rank_gain"), "last_rank", ID], k
    )
    return top_gains.select(
        "week_start", "location", "position", ID, "first_rank", "last_rank", "rank_gain"
    )


def top_rank_streaks(history: DataFrame) -> DataFrame:
    """Find streaks of consecutive crawl days in the weekly top ten. Days without a crawl do not end a streak."""
    day_window = Window.orderBy(DAY)
    # There is only one row per crawl day, so the unpartitioned window and the broadcast stay small.
    crawl_days = (
        history.select(DAY)
        .distinct()
        .withColumns(
            {
                "crawl_no": row_number().over(day_window),
                "is_last": lead(DAY).over(day_window).isNull(),
            }
        )
    )
    top_ranked = history.filter(_is_top_ranked()).join(broadcast(crawl_days), DAY)
    return (
        top_ranked.withColumn(
            "crawls_missed", col("crawl_no") - row_number().over(snapshot_window())
        )
        .groupBy(ID, "crawls_missed")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            count("*").alias("crawl_days"),
            F.min("week_rank").alias("best_rank"),
            bool_or("is_last").alias("is_open"),
        )
        .drop("crawls_missed")
    )


def catalog_turnover(history: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped listings per crawl day."""
    snapshots = history.select(DAY, lag(DAY).over(snapshot_window()).alias("last_seen"))
    daily_counts = (
        snapshots.groupBy(DAY, "last_seen")
        .count()
        .groupBy(DAY)
        .agg(
            F.sum("count").alias("listed"),
            F.sum(when(col("last_seen").isNull(), col("count")).otherwise(0)).alias(
                "first_seen"
            ),
            F.max("last_seen").alias("closest_day"),
            max_by("count", "last_seen").alias("closest_count"),
        )
    )
    # The aggregation leaves one row per crawl day, so an unpartitioned window is safe.
    day_window = Window.orderBy(DAY)
    retained_count = when(
        col("closest_day") == lag(DAY).over(day_window), col("closest_count")
    ).otherwise(0)
    turnover = daily_counts.withColumns(
        {
            "stayed": retained_count,
            "listed_before": lag("listed", 1, 0).over(day_window),
        }
    )
    return turnover.selectExpr(
        DAY,
        "listed",
        "first_seen",
        "stayed",
        "listed - first_seen - stayed AS returned",
        "listed_before - stayed AS dropped",
    )


def category_popularity(
    listings: DataFrame, history: DataFrame, as_of: date, lookback_days: int = 28
) -> DataFrame:
    """Return each category's share of recent top-ten rankings, median rank and leading listing."""
    in_period = col(DAY).between(
        date_literal(as_of - timedelta(lookback_days - 1)), date_literal(as_of)
    )
    ranked_listings = (
        history.filter(in_period & col("week_rank").isNotNull())
        .groupBy(ID)
        .agg(
            collect_list("week_rank").alias("daily_ranks"),
            count_if(_is_top_ranked()).alias("top_days"),
        )
    )
    ranked_listings = checkpoint(
        ranked_listings.join(get_listing_segments(listings).drop("location"), ID)
    )
    leader_id = F.min(when(col("top_days") > 0, struct(-col("top_days"), ID)))[ID]
    totals = ranked_listings.groupBy("category").agg(
        count("*").alias("listing_count"),
        F.sum(array_size("daily_ranks")).alias("ranked_days"),
        F.sum("top_days").alias("top_ten_days"),
        leader_id.alias("leader_id"),
    )
    ranks = ranked_listings.select(
        "category", explode("daily_ranks").alias("week_rank")
    )
    medians = exact_median(ranks, ["category"], "week_rank", "median_rank")
    share = try_divide(
        "top_ten_days", ranked_listings.agg(F.sum("top_days")).scalar()
    ).alias("top_ten_share")
    return null_safe_join(totals, medians, ["category"], "inner").select(
        "category",
        "listing_count",
        "ranked_days",
        "top_ten_days",
        share,
        "median_rank",
        "leader_id",
    )
