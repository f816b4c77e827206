"""Near-duplicate detection with SimHash (Charikar, 2002), using masked fingerprint segments as join keys.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs
in at most one bit. Masking that bit makes the segments equal, so an equi-join finds every matching pair.
Only distinct fingerprints are joined, so any number of exact duplicates collapses to one row.
"""

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit, min_by, struct, xxhash64

from vitrine.llm.batches import encode_utf8, map_texts, shingle_hashes
from vitrine.llm.corpus import filter_by_row_keys, row_key, text_or_empty
from vitrine.operators.components import label_components
from vitrine.operators.joins import broadcast_if_small, broadcast_or_skew_join
from vitrine.sources.scratch import Workspace

BITS = 64
MAX_DISTANCE = 4


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    hashes = shingle_hashes(words, min(shingle_words, len(words)))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles. Words are split on ASCII
    whitespace and only A-Z are lowercased. A text shorter than a shingle is treated as one shingle, and a
    text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(encoded, shingle_words)
                for encoded in encode_utf8(texts)
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _build_bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build an array literal with one 64-bit mask per set of bit positions."""
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return lit(masks.view(np.int64))


def _explode_bucket_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into 64 bucket keys, one per bit, by hashing its segment with that bit masked."""
    n_segments = max_distance // 2 + 1
    masks = _build_bit_masks(
        set(range(wildcard % n_segments, BITS, n_segments)) - {wildcard}
        for wildcard in range(BITS)
    )
    masked = nodes.select("fingerprint", explode(masks).alias("mask"))
    return masked.select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("key"),
    )


def _link_large_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same components as pairwise comparison, at a fixed cost per fingerprint.

    Two matching fingerprints share a midpoint within half of `max_distance` of each. Every fingerprint near
    a midpoint matches the smallest one within the inner radius (`max_distance // 2`), so a single edge to
    that one replaces the pairwise edges.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        flip_masks = _build_bit_masks(
            bits
            for size in range(radius + 1)
            for bits in combinations(range(BITS), size)
        )
        exploded = nodes.select("fingerprint", explode(flip_masks).alias("flip"))
        return exploded.select(
            "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint")
        )

    min_by_midpoint = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        explode_midpoints(max_distance - max_distance // 2)
        .join(min_by_midpoint, "midpoint")
        .select("fingerprint", "other")
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 2, max_pairwise_size: int = 8
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) that connect all distinct fingerprints within `max_distance` bits.

    Buckets with at most `max_pairwise_size` members are compared pairwise. Larger buckets are linked through
    midpoints, which is also exact, so the threshold does not affect the connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    workspace = Workspace(nodes.sparkSession)
    bucket_keys = _explode_bucket_keys(nodes, max_distance)
    bucket_counts = workspace.table(
        bucket_keys.groupBy("key").count().filter("count > 1")
    )
    candidates = workspace.table(
        broadcast_or_skew_join(
            bucket_keys,
            bucket_counts,
            ["key"],
            "inner",
            ["fingerprint"],
            counts=bucket_counts,
        )
    )
    workspace.keep_only(candidates)

    small_buckets = candidates.filter(col("count") <= max_pairwise_size)
    pairs = small_buckets.join(
        small_buckets.select("key", col("fingerprint").alias("other")), "key"
    ).filter("fingerprint > other")
    matching_pairs = pairs.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )
    large_bucket_nodes = (
        candidates.filter(col("count") > max_pairwise_size)
        .select("fingerprint")
        .distinct()
    )
    return matching_pairs.select("fingerprint", "other").union(
        _link_large_buckets(large_bucket_nodes, max_distance)
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: `doc_id`, `row_key`, `fingerprint`, `component_id` and `is_representative`.
    A group is a connected component of matching fingerprints, and `component_id` is its smallest id. The row
    with that id is the representative; a text hash breaks ties between different texts with the same id.

    Null and empty texts have fingerprint 0 and are linked like any other; long texts are not truncated. A bit
    set in exactly half the shingles is 0. Each row is grouped by its own text, even if its id is duplicated
    or null. A group with only null ids has a null `component_id`. Empty input returns no rows, and other
    columns are ignored.
    """
    workspace = Workspace(docs.sparkSession)
    fingerprints = workspace.table(
        docs.select(
            row_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("has_no_id"), "row_key")
    # Each node explodes into 64 rows, so repartition explicitly to keep small partitions from being coalesced.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = workspace.table(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .repartition(n_partitions)
    )

    components = workspace.table(
        label_components(
            nodes, "fingerprint", link_fingerprints(nodes, max_distance), "component"
        )
    )
    representatives = components.groupBy("component").agg(
        F.min("first")["row_key"].alias("leader")
    )
    assignments = broadcast_or_skew_join(
        components, representatives, ["component"], "inner", spread_by=["fingerprint"]
    )
    assignments = workspace.table(assignments.select("fingerprint", "leader"))
    workspace.keep_only(fingerprints, assignments)
    return broadcast_or_skew_join(
        fingerprints, assignments, ["fingerprint"], "inner", spread_by=["row_key"]
    ).select(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row_key") == col("leader")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per group from `group_near_duplicates`.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    key_counts = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("row_key", "is_representative")
        .count()
    )
    duplicate_keys = Workspace(docs.sparkSession).table(
        key_counts.filter("NOT is_representative OR count > 1")
    )
    unique_docs = filter_by_row_keys(
        docs, broadcast_if_small(duplicate_keys), "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_representative")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = filter_by_row_keys(
        docs, broadcast_if_small(tied_keys), "left_semi"
    ).select(row_key(), struct("*").alias("row"))
    deduplicated = tied_rows.groupBy("row_key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
