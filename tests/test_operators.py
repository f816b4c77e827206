"""Test the generic operators against brute-force results, using the query plans they would get on large data."""

import math
import statistics
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, spark_partition_id

from tests.support import assert_same_rows, create_df, to_sorted_tuples
from vitrine.functions import geo
from vitrine.operators import buckets
from vitrine.operators.buckets import find_candidate_pairs
from vitrine.operators.components import connected_components
from vitrine.operators.joins import (
    MAX_BROADCAST_ROWS,
    as_of_join,
    broadcast_if_small,
    skew_join,
)
from vitrine.operators.merge import preserve_existing_values, upsert
from vitrine.operators.neighbors import nearest_neighbors
from vitrine.operators.proximity import build_edges_within_radius, nearest_members
from vitrine.operators.quantiles import exact_median, percentiles
from vitrine.operators.ranking import with_index
from vitrine.sources.scratch import get_shared_folder

pytestmark = pytest.mark.usefixtures("distributed")


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, omitting nodes that map to themselves."""
    components = {}
    for src, dst in edges:
        if src not in components or dst not in components[src]:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def haversine(point_a, point_b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([point_a, point_b]).tolist()
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * geo.EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def create_points_df(spark, coordinates):
    df = create_df(
        spark,
        "spot int, north double, east double",
        [(n, *coord) for n, coord in enumerate(coordinates)],
    )
    point = geo.to_point(col("north"), col("east"))
    return df.select("spot", point.alias("point"), array("spot").alias("members"))


def random_coordinates(rng, max_lat, max_lon, spread, count):
    return [
        (max_lat + rng.uniform(-spread, 0), max_lon + rng.uniform(-spread, 0))
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = create_df(
        spark,
        "key string, n int",
        [(["hot", None, f"k{n % 50}"][n % 3], n) for n in range(900)],
    )
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert to_sorted_tuples(
        skew_join(df, lookup_df, ["key"], how, ["n"], rows_per_slice=10)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_skew_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined = skew_join(
        df, spark.range(9000).toDF("key"), ["key"], "inner", ["id"], rows_per_slice=30
    )
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 9000 / 5
    )


def test_skew_join_accepts_precomputed_key_counts(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    counts = df.groupBy("key").count()
    joined = skew_join(
        df, counts, ["key"], "inner", ["id"], rows_per_slice=30, counts=counts
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 5


def test_skew_join_spreads_multiple_hot_keys_across_partitions(spark):
    df = spark.range(300 * 100).selectExpr("id % 300 AS key", "id")
    joined = skew_join(
        df, spark.range(300).toDF("key"), ["key"], "inner", ["id"], rows_per_slice=5
    )
    key_stats = (
        joined.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"), F.count("*"))
    )
    assert [(n_tasks > 1, n_rows) for _, n_tasks, n_rows in key_stats.collect()] == [
        (True, 100)
    ] * 300


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
    wide_df = df.selectExpr("repeat('가', 1000) AS key")
    assert broadcast_if_small(wide_df, max_bytes=29_000) is wide_df
    assert broadcast_if_small(wide_df, max_bytes=31_000) is not wide_df


def test_upsert_overwrites_with_nulls_and_matches_null_keys(spark):
    schema = "key string, value int"
    target = create_df(spark, schema, [("a", 1), (None, 2), ("", 3)])
    changes = create_df(spark, schema, [("a", None), (None, 8), ("b", 7)])
    merged = upsert(target, changes, ["key"])
    assert_same_rows(merged.collect(), [("a", None), (None, 8), ("", 3), ("b", 7)])
    assert to_sorted_tuples(upsert(merged, changes, ["key"])) == to_sorted_tuples(
        merged
    )


def test_preserves_existing_values_including_nulls(spark):
    schema = "key string, value int, fixed int"
    target = create_df(spark, schema, [("a", 1, None), ("", 2, 2)])
    changes = create_df(spark, schema, [("a", None, 9), ("", 8, 9), ("b", 7, 9)])
    actual = preserve_existing_values(changes, target, "key", ["fixed"])
    assert_same_rows(actual.collect(), [("a", None, None), ("", 8, 2), ("b", 7, 9)])


def test_splitting_oversized_bucket_preserves_similar_pairs(spark):
    def make_elements(n):
        return [*(f"{n // 2}-{i}" for i in range(200)), str(n)]

    rows = [(n, [0, 1 + n % 200], make_elements(n)) for n in range(400)]
    members = create_df(
        spark, "member int, buckets array<bigint>, elements array<string>", rows
    )
    pairs = set(to_sorted_tuples(find_candidate_pairs(members, crowd_size=10)))
    assert {(n + 200, n) for n in range(200)} <= pairs
    assert len({(n + 1, n) for n in range(0, 400, 2)} & pairs) >= 190
    assert len(pairs) <= 400


@pytest.mark.parametrize("block_size", [200, 8192])
def test_scored_pairs_match_brute_force_for_any_block_and_pass_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(buckets, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(buckets, "ROWS_PER_PASS", block_size)
    rng = Random(5)

    def random_subset(population_size, size_limit):
        return rng.sample(range(population_size), rng.randrange(size_limit))

    def jaccard(left, right):
        return len({*left} & {*right}) / max(len({*left, *right}), 1)

    rows = [
        (
            n,
            [-1] * (n % 9 > 0) + random_subset(300, 4),
            random_subset(12, 6),
            random_subset(200, 20),
        )
        for n in range(1000)
    ]
    candidate_pairs = [
        (left, right)
        for right, left in combinations(rows, 2)
        if {*left[1]} & {*right[1]}
    ]
    scored_pairs = [
        (left[0], right[0], *map(jaccard, left[2:], right[2:]))
        for left, right in candidate_pairs
    ]
    expected = [
        pair
        for pair in scored_pairs
        if round(0.75 * pair[2] + 0.25 * pair[3], 9) >= 0.5
    ]
    members = create_df(
        spark,
        "member int, buckets array<bigint>, elements array<int>, tags array<int>",
        rows,
    )
    actual = find_candidate_pairs(
        members, weights={"elements": 0.75, "tags": 0.25}, min_score=0.5
    )
    assert len(expected) > 1000 and sorted(to_sorted_tuples(actual)) == sorted(expected)


def test_connected_components_cleans_up_intermediate_files(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.rglob("working-*"))
    assert (
        connected_components(
            spark.range(300).selectExpr("id", "id + 1 AS next")
        ).count()
        == 300
    )
    assert len(set(folder.rglob("working-*")) - existing_paths) == 1


@pytest.mark.parametrize(
    ("changed", "join"),
    [(10, "BroadcastHashJoin"), (MAX_BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_upsert_shuffles_target_only_for_large_change_sets(
    spark, capsys, changed, join
):
    merged = upsert(spark.range(-5, 5), spark.range(changed), ["id"])
    merged.explain()
    assert join in capsys.readouterr().out
    assert merged.count() == changed + 5


def test_as_of_join_ignores_future_updates(spark):
    day1, day2, day3 = (date(2026, 1, day) for day in (1, 2, 3))
    df = create_df(
        spark,
        "key string, day date",
        [("a", day1), ("a", day2), ("a", day3), ("b", day3)],
    )
    updates = create_df(
        spark,
        "key string, day date, value int",
        [("a", day2, None), ("c", day1, 1), ("b", day1, 2)],
    )
    assert_same_rows(
        as_of_join(df, updates, "key", "day", "since").collect(),
        [
            ("a", day1, None, None),
            ("a", day2, day2, None),
            ("a", day3, day2, None),
            ("b", day3, day1, 2),
        ],
    )


def test_quantiles_across_blocks(spark):
    rng = Random(1)
    boundary_values = [-(2**31), -65537, -1, 0, 65535, 65536, 2**31 - 1]
    groups = {
        key: rng.choices(boundary_values, k=rng.randint(1, 8))
        for key in [None, *range(60)]
    }
    groups[60] = [rng.randrange(-(10**6), 10**6) for _ in range(2000)]
    df = create_df(
        spark,
        "key int, value int",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    medians = dict(exact_median(df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}
    assert_same_rows(
        percentiles(df, ["key"], "value", {"low": 25, "high": 100}).collect(),
        [
            (key, len(values), sorted(values)[(len(values) - 1) // 4], max(values))
            for key, values in groups.items()
        ],
    )


def test_with_index_numbers_rows_in_order(spark):
    values = Random(2).sample(range(10**6), 3000)
    indexed = with_index(
        create_df(spark, "value int", [(value,) for value in values]),
        ["value"],
        "index",
    )
    assert sorted(map(tuple, indexed.collect())) == [
        (value, index) for index, value in enumerate(sorted(values))
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    nodes = rng.sample(
        [f"{prefix}{n}" for prefix in ("", "ｚ", "😀") for n in range(500)], 1500
    )
    edges = [*pairwise(nodes[:500]), *((nodes[500], leaf) for leaf in nodes[500:1000])]
    edges += [tuple(rng.choices(nodes[1000:], k=2)) for _ in range(200)]
    assert dict(
        connected_components(create_df(spark, "a string, b string", edges)).collect()
    ) == reference_components(edges)


def test_nearest_members_in_dense_clusters_and_across_antimeridian(spark):
    rng = Random(4)
    coords = random_coordinates(rng, 37.5, 127, 0.00005, 200) + random_coordinates(
        rng, 37.51, 127.01, 0.05, 120
    )
    coords += random_coordinates(rng, 90, 180, 0.005, 5) + [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.999, 0.0),
        (-40.0, 20.0),
    ]
    expected = []
    for point_id, coord in enumerate(coords):
        distances = (
            (round(haversine(coord, other)), member)
            for member, other in enumerate(coords)
        )
        nearest = sorted(pair for pair in distances if 1 <= pair[0] <= 1000)[:3]
        expected += [
            (point_id, member, distance_m, rank)
            for rank, (distance_m, member) in enumerate(nearest, start=1)
        ]
    assert_same_rows(
        nearest_members(create_points_df(spark, coords), 3, 1000, crowd=8).collect(),
        expected,
    )


def test_sparse_radius_edges_give_same_components_as_all_pairs(spark):
    rng = Random(5)
    centers = random_coordinates(rng, 37.5, 127, 0.015, 40)
    coords = [
        coord
        for center in centers
        for coord in random_coordinates(rng, *center, 0.0006, 10)
    ]
    pairs_in_radius = [
        (a, b)
        for a, b in combinations(range(len(coords)), 2)
        if haversine(coords[a], coords[b]) <= 200
    ]
    edges = build_edges_within_radius(
        create_points_df(spark, coords), 200, witnesses=1
    ).collect()
    assert reference_components(edges) == reference_components(pairs_in_radius)
    assert len(edges) < 3 * len(coords) < len(pairs_in_radius)


def test_nearest_neighbors_has_high_recall(spark):
    rng = np.random.default_rng(6)
    outliers = [[99_999] * 7, [-99_999] * 7]
    vectors = np.vstack(
        [rng.integers(0, 10_000, (4000, 7)), np.full((2000, 7), 5000), outliers]
    )
    points = create_df(
        spark,
        "id string, vector array<int>",
        [(f"{n:04d}", row) for n, row in enumerate(vectors.tolist())],
    )
    neighbors = defaultdict(list)
    for row in sorted(nearest_neighbors(points, 5).collect()):
        neighbors[int(row.id)].append((row.squared_distance, int(row.neighbor_id)))

    hits = 0
    for index, vector in enumerate(vectors):
        squared_distances = ((vectors - vector) ** 2).sum(axis=1)
        neighbor_ids = {i for _, i in neighbors[index]} - {index}
        assert (
            neighbors[index] == sorted((squared_distances[i], i) for i in neighbor_ids)
            and len(neighbor_ids) == 5
        )
        hits += sum(
            squared_distances[list(neighbor_ids)]
            <= np.partition(squared_distances, 5)[5]
        )
    assert hits >= 0.95 * 5 * len(vectors)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbors_returns_all_pairs_for_fewer_than_k_points(spark, count):
    points = create_df(
        spark,
        "id string, vector array<int>",
        [(str(n), [n // 2, 0]) for n in range(count)],
    )
    assert nearest_neighbors(points, 5).count() == count * (count - 1)
