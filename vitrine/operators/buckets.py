"""Find similar pairs within hash buckets. Bucket size affects how similar pairs are found, never which ones.

The number of pairs is quadratic in the bucket size, and few of them are similar. Only members are therefore
shuffled: each task compares its members locally, and only the pairs that pass the filter are written.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitrine.operators.joins import skew_join
from vitrine.operators.rows import union_by_name
from vitrine.sources.scratch import Workspace

MAX_ALL_PAIRS_BUCKET_SIZE = 256

# Larger buckets are split into blocks of about this many members, and each block pair is compared separately.
BLOCK_SIZE = 8192

# Each member is shuffled once per bucket. Above max(this, member count) rows, the shuffle runs in multiple passes.
ROWS_PER_PASS = 1_000_000

# Bounds on how many members a task compares at once against at most `_MAX_STRIPE` others.
_MIN_STRIPE, _MAX_STRIPE = 128, 768

# Exceeds both float32 error and the error from rounding a score to six decimals.
_SCORE_TOLERANCE = 1e-5

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `left` and `right`.

    Frequent elements are counted by a matrix product, and rare ones by enumerating the pairs that contain them.
    """
    rows, columns = (
        np.repeat(np.arange(len(sets)), np.diff(sets.offsets)) for sets in (left, right)
    )
    encoded = pc.dictionary_encode(pa.concat_arrays([left.flatten(), right.flatten()]))
    row_codes, column_codes = np.split(
        encoded.indices.to_numpy().astype(np.intp), [len(rows)]
    )
    row_freqs, column_freqs = (
        np.bincount(codes, minlength=len(encoded.dictionary))
        for codes in (row_codes, column_codes)
    )
    is_frequent = row_freqs * column_freqs > len(left) * len(right) // 512
    frequent_indices = np.cumsum(is_frequent) * is_frequent

    def build_incidence_matrix(
        n_sets: int, set_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_sets, np.count_nonzero(is_frequent) + 1), np.float32)
        matrix[set_indices, frequent_indices[codes]] = 1
        return matrix[:, 1:]

    overlaps = (
        build_incidence_matrix(len(left), rows, row_codes)
        @ build_incidence_matrix(len(right), columns, column_codes).T
    )

    rare_freqs = np.where(is_frequent | (row_freqs == 0), 0, column_freqs)
    rare_indices = np.flatnonzero(rare_freqs[column_codes])
    postings = columns[rare_indices[np.argsort(column_codes[rare_indices])]]
    counts = rare_freqs[row_codes]
    posting_indices = np.repeat(
        np.cumsum(rare_freqs)[row_codes] - np.cumsum(counts), counts
    ) + np.arange(counts.sum())
    np.add.at(
        overlaps.reshape(-1),
        np.repeat(rows * len(right), counts) + postings[posting_indices],
        np.float32(1),
    )
    return overlaps


def _union_sizes(
    left: pa.ListArray, right: pa.ListArray, overlaps: np.ndarray
) -> np.ndarray:
    """Return the Jaccard denominators. An empty set has no overlap, so it can safely be treated as size 1."""
    sizes = (
        np.maximum(np.diff(sets.offsets), 1).astype(np.float32)
        for sets in (left, right)
    )
    return np.add.outer(*sizes) - overlaps


@dataclass(frozen=True)
class _PairFilter:
    """Filters the pairs in a bucket by the criteria described in `find_candidate_pairs`."""

    elements: str
    crowd_size: int
    min_similarity: float
    weights: Mapping[str, float]
    min_score: float

    @property
    def sets(self) -> list[str]:
        return list(dict.fromkeys([self.elements, *self.weights]))

    @property
    def evidence(self) -> list[str]:
        return [f"{name}_similarity" for name in self.weights]

    def of_group(
        self, group: pa.Table, low: int, high: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matching pairs between blocks `low` and `high` of each bucket in `group`, in bounded batches."""
        (rows,) = (
            group.sort_by([("bucket", "ascending"), ("block", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        left, right = (
            rows.filter(pc.equal(rows["block"], block)) for block in (high, low)
        )
        left_buckets = left["bucket"].to_numpy()
        right_buckets = right["bucket"].to_numpy()
        right_starts = np.searchsorted(right_buckets, left_buckets)
        left_stops = np.searchsorted(left_buckets, left_buckets, "right")
        right_stops = (
            np.arange(len(left))
            if low == high
            else np.searchsorted(right_buckets, left_buckets, "right")
        )
        left_start = 0
        while left_start < len(left):
            stripe = slice(
                left_start,
                left_start
                + min(
                    max(left_stops[left_start] - left_start, _MIN_STRIPE), _MAX_STRIPE
                ),
            )
            right_stop = right_stops[stripe][-1]
            for right_start in range(right_starts[left_start], right_stop, _MAX_STRIPE):
                right_indices = np.arange(
                    right_start, min(right_start + _MAX_STRIPE, right_stop)
                )
                pair_mask = (right_indices >= right_starts[stripe, None]) & (
                    right_indices < right_stops[stripe, None]
                )
                yield from self._passing(
                    left[stripe],
                    right.slice(right_start, len(right_indices)),
                    pair_mask,
                )
            left_start = stripe.stop

    def _passing(
        self, left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sets_by_name = {
            name: (left["sets"].field(name), right["sets"].field(name))
            for name in self.sets
        }
        overlaps = {
            name: _intersection_sizes(*sets) for name, sets in sets_by_name.items()
        }
        unions = {
            name: _union_sizes(*sets, overlaps[name])
            for name, sets in sets_by_name.items()
        }
        score = sum(
            overlaps[name] / unions[name] * weight
            for name, weight in self.weights.items()
        )
        pairs = np.divmod(
            np.flatnonzero(pair_mask & (score >= self.min_score - _SCORE_TOLERANCE)),
            len(right),
        )
        if not len(pairs[0]):
            return

        similarities = {
            name: overlaps[name][pairs].astype(np.float64) / unions[name][pairs]
            for name in sets_by_name
        }
        is_similar = (similarities[self.elements] > 0) & (
            similarities[self.elements] >= self.min_similarity
        )
        is_large_bucket = left["count"].to_numpy()[pairs[0]] > self.crowd_size
        (rows, row_inverse), (columns, column_inverse) = (
            np.unique(indices, return_inverse=True) for indices in pairs
        )
        earlier_bucket_overlaps = _intersection_sizes(
            left["earlier"].take(rows), right["earlier"].take(columns)
        )[row_inverse, column_inverse]
        if (
            keep_mask := (earlier_bucket_overlaps == 0)
            & (is_similar | ~is_large_bucket)
        ).any():
            ids = left["member"].take(pairs[0][keep_mask]), right["member"].take(
                pairs[1][keep_mask]
            )
            similarity_arrays = (similarities[name][keep_mask] for name in self.weights)
            yield pa.record_batch(
                [*ids, *similarity_arrays], ["member", "mate", *self.evidence]
            )


def _with_shared_buckets(
    members: DataFrame, set_columns: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return members that share a bucket, with their `sets` as 64-bit hashes and `shared` buckets, smallest first."""
    hashes = (
        array_distinct(transform(name, lambda element: xxhash64(element)))
        for name in set_columns
    )
    sets_struct = struct(
        *(
            coalesce(hashed, array()).alias(name)
            for name, hashed in zip(set_columns, hashes)
        )
    )
    buckets = array_distinct(
        transform(array_compact("buckets"), lambda bucket: xxhash64(bucket))
    )
    members = workspace.table(
        members.select("member", sets_struct.alias("sets"), buckets.alias("buckets"))
    )
    exploded = members.select("member", explode("buckets").alias("bucket"))
    bucket_counts = workspace.table(
        exploded.groupBy("bucket").count().filter("count > 1")
    )
    with_counts = skew_join(
        exploded,
        bucket_counts,
        ["bucket"],
        "inner",
        spread_by=["member"],
        counts=bucket_counts,
    )
    sorted_buckets = sort_array(collect_list(struct("count", "bucket")))
    member_buckets = workspace.table(
        with_counts.repartition("member")
        .groupBy("member")
        .agg(sorted_buckets.alias("shared"))
    )
    return workspace.table(members.drop("buckets").join(member_buckets, "member"))


def _replicate_to_block_pairs(
    members: DataFrame, n_passes: int, pass_index: int
) -> DataFrame:
    """For the buckets in one pass, replicate each member once per block that its own `block` is compared with."""
    exploded = members.select("*", posexplode("shared").alias("place", "own"))
    earlier_buckets = F.slice("shared.bucket", 1, col("place")).alias("earlier")
    rows = exploded.filter(pmod("own.bucket", lit(n_passes)) == pass_index).select(
        "member", "sets", "own.*", earlier_buckets
    )
    n_blocks = F.ceil(col("count") / BLOCK_SIZE)
    block = pmod(xxhash64("member"), n_blocks)
    other_block = explode(sequence(lit(0), n_blocks - 1))
    replicated = rows.select("*", block.alias("block"), other_block.alias("other"))
    return replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def find_candidate_pairs(
    members: DataFrame,
    crowd_size: int = MAX_ALL_PAIRS_BUCKET_SIZE,
    min_similarity: float = 0.0,
    elements: str = "elements",
    weights: Mapping[str, float] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Return (`member`, `mate`) pairs that share any of their `buckets`, greater id first. Expects one row per member.

    Buckets with up to `crowd_size` members yield all their pairs. Larger buckets skip only pairs that have no
    `elements` in common or whose Jaccard similarity is below `min_similarity`. To avoid duplicates, each pair is
    emitted only from the smallest bucket that contains it.

    `weights` maps set columns to weights. Their Jaccard similarities are added as `<name>_similarity`, and pairs
    whose weighted sum falls below `min_score` by more than a rounding error are filtered out.
    """
    pair_filter = _PairFilter(
        elements, crowd_size, min_similarity, dict(weights or {}), min_score
    )
    id_type = members.schema["member"].dataType.simpleString()
    schema = ", ".join(
        [
            f"member {id_type}",
            f"mate {id_type}",
            *(f"`{name}` double" for name in pair_filter.evidence),
        ]
    )

    def compare_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from pair_filter.of_group(
            pa.Table.from_batches(batches), key[0].as_py(), key[1].as_py()
        )

    workspace = Workspace(members.sparkSession)
    members = _with_shared_buckets(members, pair_filter.sets, workspace)
    workspace.keep_only(members)
    n_members, n_rows = members.agg(
        count("*"), coalesce(F.sum(size("shared")), lit(1))
    ).first()
    n_passes = ceil(n_rows / max(n_members, ROWS_PER_PASS))
    # Most buckets are tiny, so bundle them to give each UDF call about one block of rows.
    bundle_id = pmod(xxhash64("bucket"), lit(ceil(n_rows / n_passes / BLOCK_SIZE)))
    pass_dfs = (
        _replicate_to_block_pairs(members, n_passes, pass_index).withColumn(
            "bundle", bundle_id
        )
        for pass_index in range(n_passes)
    )
    pair_dfs = [
        workspace.table(
            df.groupBy("low", "high", "bundle").applyInArrow(compare_blocks, schema)
        )
        for df in pass_dfs
    ]
    workspace.keep_only(*pair_dfs)
    ids = greatest("member", "mate").alias("member"), least("member", "mate").alias(
        "mate"
    )
    return union_by_name(pair_dfs).select(*ids, *pair_filter.evidence)
