"""Approximate nearest neighbor search for low-dimensional integer vectors.

Points are sorted along several randomly rotated Z-order curves, and each curve is split into
equal-sized blocks. Nearby points share a block on most curves, so comparing within blocks gives
high recall at a fixed cost per point, regardless of the data distribution.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    least,
    lit,
    sequence,
)

from vitrine.operators.joins import skew_join
from vitrine.operators.ranking import top_k_per_group, with_index
from vitrine.operators.rows import unnest
from vitrine.sources.scratch import checkpoint

CURVES = 8
BLOCK_SIZE = 512

# Bits per curve axis: enough for vectors with a norm of up to 2**19 after rotation and translation.
_BITS = 22


def nearest_neighbors(
    points: DataFrame, k: int, num_curves: int = CURVES, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return k neighbors of each (`id`, `vector`) as (`position`, `neighbor_id`, `squared_distance`).

    A point is never its own neighbor. Duplicate vectors are queried once, and only k + 1 points per
    distinct vector are needed as candidates.
    """
    points = checkpoint(points)
    candidates = checkpoint(top_k_per_group(points, ["vector"], ["id"], k + 1))
    blocks = _assign_blocks(candidates, num_curves, max(block_size, k + 1))
    block_neighbors = _search_blocks(blocks, k + 1)
    top_neighbors = F.slice(
        array_sort(array_distinct(flatten(collect_list("nearest")))), 1, k + 1
    )
    neighbors = block_neighbors.groupBy("vector").agg(top_neighbors.alias("nearest"))

    non_self = F.slice(
        F.filter("nearest", lambda neighbor: neighbor["neighbor_id"] != col("id")), 1, k
    )
    matched = skew_join(
        points, neighbors, ["vector"], "inner", spread_by=["id"]
    ).select("id", non_self.alias("others"))
    return unnest(matched, "others", "position", "near").select(
        "id", "position", "near.*"
    )


def _curve_position(curve: Column, vector: Column) -> Column:
    @arrow_udf("binary")
    def encode_z_order(curves: pa.Array, vectors: pa.Array) -> pa.Array:
        coords = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
        curve_ids = curves.to_numpy()
        num_dims = coords.shape[1]
        for curve_id in np.unique(curve_ids):
            rng = np.random.default_rng(curve_id)
            rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
            coords[curve_ids == curve_id] = coords[
                curve_ids == curve_id
            ] @ rotation + rng.uniform(2**19, 2**21, num_dims)
        bits = (
            coords.astype(np.uint32)[:, None, :]
            >> np.arange(_BITS, dtype=np.uint32)[::-1, None]
            & 1
        )
        keys = np.packbits(bits.reshape(len(coords), -1), axis=1)
        return pa.array(map(bytes, keys), pa.binary())

    return encode_z_order(curve, vector)


def _assign_blocks(
    candidates: DataFrame, num_curves: int, block_size: int
) -> DataFrame:
    """Assign each candidate to one block per curve. Blocks hold at least `block_size` rows and fewer than twice that."""
    num_candidates = max(candidates.count(), 1)
    replicated = candidates.withColumn(
        "curve", explode(sequence(lit(0), lit(num_curves - 1)))
    )
    encoded = replicated.withColumn(
        "place", _curve_position(col("curve"), col("vector"))
    )
    last_block = max(num_candidates // block_size - 1, 0)
    block = least(floor(col("index") % num_candidates / block_size), lit(last_block))
    indexed = with_index(encoded, ["curve", "place", "id"], "index")
    return indexed.select(
        "curve",
        block.alias("block"),
        "id",
        "vector",
        (col("position") == 1).alias("is_query"),
    )


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """For each distinct vector and curve, find the k nearest points in its block, including itself."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        ids = block["id"].chunk(0)
        vectors = block["vector"].chunk(0)
        coords = vectors.flatten().to_numpy().reshape(len(block), -1).astype(float)
        query_idx = np.flatnonzero(block["is_query"].to_numpy())
        sq_norms = (coords * coords).sum(axis=1)
        sq_distances = (
            sq_norms[query_idx, None] - 2 * coords[query_idx] @ coords.T + sq_norms
        )
        num_neighbors = min(k, len(block))
        nearest_idx = np.argpartition(sq_distances, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ]
        pairs = pa.StructArray.from_arrays(
            [
                pa.array(np.take_along_axis(sq_distances, nearest_idx, axis=1).ravel()),
                ids.take(nearest_idx.ravel()),
            ],
            ["squared_distance", "neighbor_id"],
        )
        offsets = np.arange(len(query_idx) + 1, dtype=np.int32) * num_neighbors
        return pa.table(
            {
                "vector": vectors.take(query_idx),
                "nearest": pa.ListArray.from_arrays(offsets, pairs),
            }
        )

    schema = "vector array<int>, nearest array<struct<squared_distance double, neighbor_id string>>"
    return blocks.groupBy("curve", "block").applyInArrow(search_block, schema)
