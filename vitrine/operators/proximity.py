"""Exact spatial searches between spots that scale near-linearly regardless of point density.

Both searches expect rows with a unique `spot` and its `point` (see `vitrine.functions.geo`).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from vitrine.functions import geo
from vitrine.operators.joins import skew_join
from vitrine.operators.ranking import top_k_per_group
from vitrine.operators.rows import union_by_name
from vitrine.sources.scratch import working_table

_REFINEMENT_FACTOR = 4
MAX_POINTS_PER_CELL = 128
REPRESENTATIVES_PER_CELL = 8


def nearest_members(
    spots: DataFrame, k: int, radius_m: int, crowd: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """For each spot, find the k nearest `members` of other spots at a rounded distance of 1 to `radius_m` metres.

    The search starts with a radius small enough for the densest area, aiming for at most `crowd` points
    per cell, and expands only for spots with fewer than k results. Those spots are sparse, so few of
    them probe any one cell.
    """
    *narrow_searches, widest_search = _plan_searches(spots, radius_m, crowd)
    results, pending = [], spots
    for targets, radius in narrow_searches:
        nearest = working_table(_nearest_within(pending, targets, radius, k))
        completed = nearest.groupBy("spot").count().filter(col("count") == k)
        results.append(nearest.join(completed, "spot", "left_semi"))
        pending = working_table(pending.join(completed, "spot", "left_anti"))
    return union_by_name([*results, _nearest_within(pending, *widest_search, k)])


def _cell_side(radius_m: int) -> float:
    """Return the grid cell size: twice the maximum distance that still rounds to `radius_m`."""
    return 2.0 * radius_m + 1.001


def _plan_searches(
    spots: DataFrame, radius_m: int, crowd: int
) -> list[tuple[DataFrame, int]]:
    """Return the (targets, radius) of each search pass, from the smallest radius needed up to `radius_m`.

    At one metre all candidates tie on distance and are ordered by member. If a cell still has more than
    `crowd` points, an initial pass keeps only the first `crowd` in each cell. The next point is flagged
    `is_barrier` and acts as a sentinel for the truncated ones.
    """
    targets = _assign_cells(spots, _cell_side(radius_m)).withColumn(
        "is_barrier", lit(False)
    )
    if targets.groupBy("cell").count().filter(col("count") > crowd).isEmpty():
        return [(targets, radius_m)]
    if radius_m > 1:
        return [
            *_plan_searches(spots, math.ceil(radius_m / _REFINEMENT_FACTOR), crowd),
            (targets, radius_m),
        ]
    top_targets = top_k_per_group(targets, ["cell"], [array_min("members")], crowd + 1)
    return [
        (top_targets.withColumn("is_barrier", col("position") > crowd), 1),
        (targets, 1),
    ]


def _nearest_within(
    query_spots: DataFrame, targets: DataFrame, radius_m: int, k: int
) -> DataFrame:
    """Return up to k nearest members within `radius_m` of each query spot.

    Sentinel rows are dropped after ranking, so a spot with one in its top k stays pending for the next pass.
    """
    point = col("point")
    cells = explode(geo.neighboring_cells(point, _cell_side(radius_m))).alias("cell")
    probes = query_spots.select("spot", point.alias("origin"), cells)
    distance_m = floor(geo.great_circle_distance(col("origin"), point) + 0.5).cast(
        "int"
    )
    candidates = (
        skew_join(
            targets.select("cell", "point", "members", "is_barrier"),
            probes,
            ["cell"],
            "inner",
            spread_by=["point"],
        )
        .withColumn("distance_m", when(col("is_barrier"), 1).otherwise(distance_m))
        .filter(col("distance_m").between(1, radius_m))
        .select("spot", explode("members").alias("member"), "distance_m", "is_barrier")
    )
    return (
        top_k_per_group(candidates, ["spot"], ["distance_m", "member"], k)
        .filter("NOT is_barrier")
        .drop("is_barrier")
    )


def build_edges_within_radius(
    spots: DataFrame, radius_m: float, witnesses: int = REPRESENTATIVES_PER_CELL
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the graph of all pairs within `radius_m`.

    Grid cells are small enough that all spots in a cell are connected. Two cells are connected if any pair
    of their spots is within the radius. Bounding boxes and up to `witnesses` representative points per cell
    resolve nearly all cell pairs; the rest are subdivided into finer cells until they are resolved too.
    """
    max_chord = geo.arc_to_chord(radius_m)
    cell_size = max_chord / math.sqrt(3) * 0.999
    cells = working_table(_summarize_cells(spots, cell_size, witnesses))
    cell_spots = _assign_cells(spots, cell_size)
    leaders = cells.select("cell", col("leader").alias("other"))
    edges = [
        skew_join(
            cell_spots, leaders, ["cell"], "inner", spread_by=["spot"]
        ).selectExpr("spot AS one", "other")
    ]

    pairs = _neighbouring_cells(cells, max_chord)
    while True:
        compared = working_table(_compare_cells(pairs, max_chord, witnesses))
        edges.append(compared.filter("is_linked").select("one", "other").distinct())
        unresolved = compared.filter("NOT is_linked").join(
            edges[-1], ["one", "other"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_by_name(edges)
        cells_to_split = unresolved.select(
            explode(array("one_cell", "other_cell")).alias("cell")
        ).distinct()
        spots = working_table(
            skew_join(
                _assign_cells(spots, cell_size),
                cells_to_split,
                ["cell"],
                "left_semi",
                spread_by=["spot"],
            )
        )
        cell_size /= _REFINEMENT_FACTOR
        pairs = _refine_cell_pairs(
            unresolved, working_table(_summarize_cells(spots, cell_size, witnesses))
        )


def _assign_cells(spots: DataFrame, cell_size: float) -> DataFrame:
    return spots.withColumn("cell", geo.grid_cell(col("point"), cell_size))


def _summarize_cells(spots: DataFrame, cell_size: float, witnesses: int) -> DataFrame:
    """Return each non-empty cell's minimum spot and a `summary` of its count, bounding box and representative points."""
    cell_spots = _assign_cells(spots, cell_size)
    cell_stats = cell_spots.groupBy("cell").agg(
        F.min("spot").alias("leader"),
        count("*").alias("size"),
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in geo.AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in geo.AXES)).alias(
            "high"
        ),
    )
    sampled = top_k_per_group(
        cell_spots, ["cell"], [xxhash64("spot"), "spot"], witnesses
    )
    representatives = sampled.groupBy("cell").agg(
        collect_list("point").alias("witnesses")
    )
    summary = struct("size", "low", "high", "witnesses").alias("summary")
    return cell_stats.join(representatives, "cell").select("cell", "leader", summary)


def _neighbouring_cells(cells: DataFrame, max_chord: float) -> DataFrame:
    """Return cell pairs whose lower bounding box corners are close enough that their spots may be within `max_chord`."""
    block_size = 2 * max_chord * (1 + 1 / math.sqrt(3))
    corner = col("summary.low")
    left = cells.withColumn("block", explode(geo.neighboring_cells(corner, block_size)))
    right = cells.withColumn("block", geo.grid_cell(corner, block_size))
    pairs = left.toDF("one_cell", "one", "one_summary", "block").join(
        right.toDF("other_cell", "other", "other_summary", "block"), "block"
    )
    return pairs.filter("one < other")


def _compare_cells(pairs: DataFrame, max_chord: float, witnesses: int) -> DataFrame:
    """Drop cell pairs that cannot be connected, and flag confirmed connections with `is_linked`."""
    left = col("one_summary")
    right = col("other_summary")
    bbox_distance = geo.vector_norm(
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0.0),
        )
        for axis in geo.AXES
    )
    is_linked = exists(
        left["witnesses"],
        lambda p: exists(
            right["witnesses"], lambda q: geo.chord_distance(p, q) <= max_chord
        ),
    )
    has_unsampled = greatest(left["size"], right["size"]) > witnesses
    candidates = (
        pairs.filter(bbox_distance <= max_chord)
        .withColumn("is_linked", is_linked)
        .filter(has_unsampled | col("is_linked"))
    )
    return candidates.select("one", "other", "one_cell", "other_cell", "is_linked")


def _refine_cell_pairs(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of their child cells."""
    parent = struct(
        *(
            floor(col(f"cell.{axis}") / _REFINEMENT_FACTOR).alias(axis)
            for axis in geo.AXES
        )
    )
    for side in ("one", "other"):
        children = child_cells.select(parent, "cell", "summary").toDF(
            "parent", f"{side}_cell", f"{side}_summary"
        )
        pairs = (
            pairs.withColumnRenamed(f"{side}_cell", "parent")
            .join(children, "parent")
            .drop("parent")
        )
    return pairs
