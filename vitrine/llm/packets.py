"""A batched shuffle for per-word entries, which as individual Spark rows would be several times the size of the text.

Entries are packed into packets: one row of arrays per text chunk and bucket. The bucket count grows with the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from vitrine.llm.batches import chunks

# Composite key of document id and text hash. The hash distinguishes texts that share an id.
DOCUMENT_KEY = ["doc", "version"]

# After buffering this many new entries, a bucket flushes its known matches before reading more.
MAX_UNSETTLED = 2_000_000

# With more buckets than this, a chunk's packets would hold fewer than twenty entries each.
MAX_DIRECT_BUCKETS = 1 << 15


@dataclass(frozen=True)
class MatchSpec:
    """Schema and callbacks for matching entries across documents.

    `entries_of` returns a chunk's entries: `DOCUMENT_KEY`, the typed `columns` (including `key`), a `route`
    partition key shared by entries that must be compared, and an `is_settled` flag for known matches. `settle`
    sets that flag on all but a few entries of each hot key, and `is_match` evaluates co-located entries.
    """

    columns: dict[str, str]
    entries_of: Callable[[pa.RecordBatch], pd.DataFrame]
    settle: Callable[[pd.DataFrame], pd.DataFrame]
    is_match: Callable[[pd.DataFrame], pd.Series]


def build_entries(chunk: pa.RecordBatch, **columns: list[np.ndarray]) -> pd.DataFrame:
    """Build entries with `is_settled` set to false, from columns given as one array per text."""
    counts = [len(keys) for keys in columns["key"]]
    doc_keys = {
        name: np.repeat(chunk[name].to_numpy(), counts) for name in DOCUMENT_KEY
    }
    values = {name: np.concatenate(arrays) for name, arrays in columns.items()}
    return pd.DataFrame(doc_keys | values | {"is_settled": False}, copy=False)


def _route_by_document(entries: pd.DataFrame) -> np.ndarray:
    """Hash each entry's document key into a partition key."""
    return pd.util.hash_array((entries["doc"] ^ entries["version"]).to_numpy()).view(
        np.int64
    )


def _pack_entries(entries: pd.DataFrame, by: list[str]) -> pa.Table:
    """Group entries on `by` and collect the other columns into arrays."""
    value_columns = [name for name in entries.columns if name not in by]
    groups = pa.table(
        {name: entries[name].to_numpy() for name in entries.columns}
    ).group_by(by, use_threads=False)
    return groups.aggregate([(name, "list") for name in value_columns]).rename_columns(
        [*by, *value_columns]
    )


def _unpack_entries(packets: pa.Table | pa.RecordBatch) -> pd.DataFrame:
    names = [name for name in packets.column_names if name != "bucket"]
    columns = {
        name: pc.list_flatten(packets[name]).to_numpy(zero_copy_only=False)
        for name in names
    }
    return pd.DataFrame(columns, copy=False)


def _packet_schema(columns: dict[str, str]) -> str:
    types = {"doc": "bigint", "version": "int"} | columns
    return ", ".join(
        [
            "bucket bigint",
            *(f"`{name}` array<{dtype}>" for name, dtype in types.items()),
        ]
    )


class BucketRouter:
    """Shuffles entries with the typed `columns` into buckets, assuming about as many senders as buckets.

    Large bucket counts use a two-stage shuffle: first to a range of adjacent buckets, then to the bucket within
    it. Each stage has a fan-out of only about sqrt(`n_buckets`), which avoids small packets. Every bucket
    receives the same entries either way.
    """

    def __init__(self, columns: dict[str, str], n_buckets: int):
        self._columns = columns
        self._range_size = (
            math.isqrt(n_buckets) if n_buckets > MAX_DIRECT_BUCKETS else 1
        )
        self.schema = _packet_schema(
            columns | {"target": "int"} if self._range_size > 1 else columns
        )

    def packets(
        self, entries: pd.DataFrame, buckets: np.ndarray, sender: int
    ) -> list[pa.RecordBatch]:
        """Pack entries into rows of `schema`. `sender` is a salt that splits each range into bucket-sized groups."""
        salted_buckets = (
            buckets - buckets % self._range_size + sender % self._range_size
        )
        bucketed_entries = entries[[*DOCUMENT_KEY, *self._columns]].assign(
            bucket=salted_buckets
        )
        if self._range_size > 1:
            bucketed_entries["target"] = buckets.astype(np.int32)
        return _pack_entries(bucketed_entries, ["bucket"]).to_batches()

    def by_bucket(self, packets: DataFrame) -> GroupedData:
        """Group packets by the target bucket of their entries."""

        def route_to_target(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in map(_unpack_entries, batches):
                entries["bucket"] = entries.pop("target").astype(np.int64)
                yield from _pack_entries(entries, ["bucket"]).to_batches()

        if self._range_size > 1:
            packets = packets.groupBy("bucket").applyInArrow(
                route_to_target, _packet_schema(self._columns)
            )
        return packets.groupBy("bucket")


def find_matching_keys(
    texts_df: DataFrame, spec: MatchSpec, n_buckets: int
) -> DataFrame:
    """Return the `keys` of the matching entries per `DOCUMENT_KEY`, omitting documents with no matches.

    To avoid skew, known matches are partitioned by document, so a hot key's bucket receives only a few entries
    per chunk. The bucket flushes its own known matches in turn, which bounds memory for any number of chunks.
    """
    key_type = spec.columns["key"]
    entry_router = BucketRouter(spec.columns | {"is_settled": "boolean"}, n_buckets)
    match_router = BucketRouter({"key": key_type}, n_buckets)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                entries = spec.entries_of(batch[rows])
                buckets = (
                    np.where(
                        entries["is_settled"],
                        _route_by_document(entries),
                        entries["route"],
                    )
                    % n_buckets
                )
                first_doc, first_version = (
                    batch[name][rows.start].as_py() for name in DOCUMENT_KEY
                )
                yield from entry_router.packets(
                    entries, buckets, sender=first_doc ^ first_version
                )

    def partition_matches(matches: pd.DataFrame, bucket: int) -> list[pa.RecordBatch]:
        keys = matches[[*DOCUMENT_KEY, "key"]].drop_duplicates()
        return match_router.packets(
            keys, _route_by_document(keys) % n_buckets, sender=bucket
        )

    def match_entries(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_since_flush = [], 0
        for batch in packets:
            bucket = batch["bucket"][0].as_py()
            buffer.append(_unpack_entries(batch))
            n_since_flush += len(buffer[-1])
            if n_since_flush > MAX_UNSETTLED:
                entries = spec.settle(pd.concat(buffer, ignore_index=True))
                yield from partition_matches(entries[entries["is_settled"]], bucket)
                buffer = [entries[~entries["is_settled"]]]
                n_since_flush = 0
        entries = pd.concat(buffer, ignore_index=True)
        yield from partition_matches(
            entries[entries["is_settled"] | spec.is_match(entries)], bucket
        )

    def aggregate_keys(packets: pa.Table) -> pa.Table:
        return _pack_entries(_unpack_entries(packets), DOCUMENT_KEY).rename_columns(
            {"key": "keys"}
        )

    # Which entries a task flags as known matches depends on its chunks. Sorting makes task retries deterministic.
    entry_packets_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partition_entries, entry_router.schema
    )
    match_packets_df = entry_router.by_bucket(entry_packets_df).applyInArrow(
        match_entries, match_router.schema
    )
    return match_router.by_bucket(match_packets_df).applyInArrow(
        aggregate_keys, f"doc bigint, version int, keys array<{key_type}>"
    )
