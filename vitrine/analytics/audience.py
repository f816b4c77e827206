"""Ticket buyer demographics and how they change over time."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    min_by,
    struct,
)

from vitrine.analytics.dimensions import get_listing_segments, snapshot_window
from vitrine.functions.audience import has_any_rate, rate_or_zero
from vitrine.functions.numbers import exact_mean
from vitrine.functions.prices import lowest_price
from vitrine.models.staging import active_listings, stage_stats
from vitrine.operators.joins import as_of_join
from vitrine.schemas import AGE_RATES, DAY, GENDER_RATES, ID, RATES


def get_latest_audiences(stats: DataFrame) -> DataFrame:
    """Return the date and rates of each listing's latest snapshot with at least one rate."""
    latest_rates = (max_by(name, DAY).alias(name) for name in RATES)
    return (
        stats.filter(has_any_rate())
        .groupBy(ID)
        .agg(F.max(DAY).alias(DAY), *latest_rates)
    )


def audience_as_of(history: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each snapshot's rank and lowest price to the latest audience stats as of that date."""
    snapshots = history.select(
        ID, DAY, "week_rank", lowest_price(col("prices_raw")).alias("price_min")
    )
    label_cols = ("top_age_group", "gender_dominant")
    audiences = stage_stats(stats.filter(has_any_rate())).select(ID, DAY, *label_cols)
    stats_age = datediff(DAY, "stats_date").alias("stats_age_days")
    return as_of_join(snapshots, audiences, ID, DAY, "stats_date").select(
        *snapshots.columns, "stats_date", stats_age, *label_cols
    )


def audience_shift(stats: DataFrame) -> DataFrame:
    """Measure each listing's audience change between its first and latest snapshots with age data."""
    snapshot = struct(DAY, "top_age_group", *AGE_RATES, "female_rate")
    top_age_changed = col("top_age_group") != lag("top_age_group").over(
        snapshot_window()
    )
    first_and_last = (
        stage_stats(stats.filter(has_any_rate(AGE_RATES)))
        .withColumn("has_new_leader", top_age_changed)
        .groupBy(ID)
        .agg(
            min_by(snapshot, DAY).alias("first"),
            max_by(snapshot, DAY).alias("last"),
            count_if("has_new_leader").alias("leader_changes"),
        )
    )
    first, last = col("first"), col("last")
    l1_distance = reduce(add, (F.abs(last[name] - first[name]) for name in AGE_RATES))
    return first_and_last.filter(first[DAY] < last[DAY]).select(
        ID,
        first[DAY].alias("first_date"),
        last[DAY].alias("last_date"),
        first["top_age_group"].alias("first_top_age"),
        last["top_age_group"].alias("last_top_age"),
        (l1_distance / 2).cast("decimal(7,3)").alias("age_shift"),
        (last["female_rate"] - first["female_rate"]).alias("female_change"),
        "leader_changes",
    )


def audience_by_segment(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Average the latest audience rates by region and category, weighting active listings equally."""
    audiences = get_latest_audiences(stats).join(
        get_listing_segments(active_listings(listings)), ID
    )
    return audiences.groupBy("location", "category").agg(
        count("*").alias("listing_count"),
        *(exact_mean(rate_or_zero(name)).alias(name) for name in AGE_RATES),
        *(exact_mean(col(name)).alias(name) for name in GENDER_RATES),
    )
