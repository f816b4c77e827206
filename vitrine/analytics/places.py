"""Venue occupancy, proximity search and spatial clustering."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    min_by,
    struct,
    when,
    zeroifnull,
)

from vitrine.functions import geo
from vitrine.models.staging import running_listings
from vitrine.operators.components import label_components
from vitrine.operators.joins import skew_join
from vitrine.operators.periods import period_changes
from vitrine.operators.proximity import build_edges_within_radius, nearest_members
from vitrine.operators.ranking import top_k_per_group
from vitrine.schemas import ID
from vitrine.sources.scratch import checkpoint

COORDINATES = ["latitude", "longitude"]


def _select_valid_coordinates(listings: DataFrame) -> DataFrame:
    return listings.filter(geo.is_valid_coordinate(*map(col, COORDINATES))).select(
        ID, *COORDINATES
    )


def _with_points(df: DataFrame) -> DataFrame:
    return checkpoint(df.withColumn("point", geo.to_point(*map(col, COORDINATES))))


def venue_occupancy(listings: DataFrame) -> DataFrame:
    """Compute each venue's occupied days, peak date and longest gap between exhibitions."""
    changes = period_changes(
        listings.filter("venue != ''"), "venue", "start_date", "end_date"
    )
    days_between_changes = datediff("next_day", "day") - 1
    stays_occupied = col("remaining") > 0
    return changes.groupBy("venue").agg(
        F.sum("opened").alias("listing_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum(when(stays_occupied, days_between_changes + 1).otherwise(1)).alias(
            "occupied_days"
        ),
        F.max("running").alias("peak_listings"),
        min_by("day", struct(-col("running"), "day")).alias("peak_date"),
        zeroifnull(F.max(when(~stays_occupied, days_between_changes))).alias(
            "longest_gap_days"
        ),
    )


def nearby_running(
    listings: DataFrame, as_of: date, k: int = 3, radius_m: int = 1000
) -> DataFrame:
    """Find each running exhibition's k nearest running neighbors at other coordinates within `radius_m`.

    Listings with the same coordinates have the same neighbors, and ties are broken by lowest id, so the
    search runs on distinct points, each represented by its k lowest listing ids.
    """
    running = _select_valid_coordinates(running_listings(listings, as_of))
    lowest_ids_by_point = top_k_per_group(running, COORDINATES, [ID], k).groupBy(
        *COORDINATES
    )
    points = _with_points(
        lowest_ids_by_point.agg(
            struct(*COORDINATES).alias("spot"), collect_list(ID).alias("members")
        )
    )
    neighbors = nearest_members(points, k, radius_m).select(
        "spot.*", "position", "member", "distance_m"
    )
    matched = skew_join(running, neighbors, COORDINATES, "inner", spread_by=[ID])
    return matched.select(
        ID, "position", col("member").alias("neighbor_id"), "distance_m"
    )


def venue_districts(listings: DataFrame, radius_m: float = 200) -> DataFrame:
    """Cluster venue coordinates into districts: connected components formed by linking points within `radius_m`."""
    points = _with_points(
        _select_valid_coordinates(listings)
        .groupBy(*COORDINATES)
        .agg(F.min(ID).alias("spot"), count("*").alias("listing_count"))
    )
    labelled = checkpoint(
        label_components(
            points.drop("point"),
            "spot",
            build_edges_within_radius(points, radius_m),
            "district_id",
        )
    )
    district_totals = labelled.groupBy("district_id").agg(
        count("*").alias("district_spots"),
        F.sum("listing_count").alias("district_listings"),
    )
    with_totals = skew_join(
        labelled, district_totals, ["district_id"], "inner", spread_by=["spot"]
    )
    return with_totals.select(*COORDINATES, "listing_count", *district_totals.columns)
