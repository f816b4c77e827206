"""Substring deduplication using fixed-size blocks as anchors.

If documents are split into blocks of (w + 1) // 2 words, any duplicate of w words contains a complete block
of the earlier document, so only those blocks need to be indexed:

1. Probe the index with every rolling block-sized window. Matched blocks and their later matches are anchors.
2. Extend each anchor left and right to all w-word windows that contain it. Group these extensions by a
   128-bit hash of their words and mark all but those from the earliest document as duplicates.
3. Merge overlapping duplicates into maximal ranges and remove them.

Document pairs are never materialized, so the cost per copy of a passage is independent of the number of copies.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from vitrine.llm.batches import encode_utf8, chunks
from vitrine.llm.corpus import text_or_empty
from vitrine.llm.packets import (
    DOCUMENT_KEY,
    MatchSpec,
    build_entries,
    find_matching_keys,
)
from vitrine.sources.scratch import Workspace

TEXT_BYTES_PER_BUCKET = 4 << 20

# A key is hot if it occurs more than this many times in a chunk.
_HOT_KEY_THRESHOLD = 4

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "ranges": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_text": pa.string(),
    }
)


class _WindowHasher:
    """Hashes word windows by summing the word hashes, each multiplied by a random odd factor for its position."""

    def __init__(self, window_words: int):
        self.window_words = window_words
        self.block_words = (window_words + 1) // 2
        self._factors = self.words(" ".join(map(str, range(window_words))).encode()) | 1

    @staticmethod
    def words(text: bytes) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape (2, n_words)."""
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, text.split())), "<i8")
            .reshape(-1, 2)
            .T
        )

    def _rolling(self, word_hashes: np.ndarray, length: int, half: int) -> np.ndarray:
        if word_hashes.shape[1] < length:
            return np.zeros(0, np.int64)
        return np.correlate(word_hashes[half], self._factors[half, :length])

    def blocks(self, word_hashes: np.ndarray) -> np.ndarray:
        return self._rolling(word_hashes, self.block_words, 0)

    def windows(self, word_hashes: np.ndarray, half: int = 0) -> np.ndarray:
        return self._rolling(word_hashes, self.window_words, half)


def _build_probes(hashing: _WindowHasher, chunk: pa.RecordBatch) -> pd.DataFrame:
    """Build a probe for every rolling block-sized window. Block-aligned windows also form the index.

    The upper 32 bits of the hash select the bucket and the lower 32 are shuffled as the key. A collision only
    adds a false anchor, whose extensions match nothing.
    """
    keys = [hashing.blocks(hashing.words(text)) for text in encode_utf8(chunk["text"])]
    is_block = [
        np.arange(len(doc_keys)) % hashing.block_words == 0 for doc_keys in keys
    ]
    probes = _resolve_hot_probes(build_entries(chunk, key=keys, is_block=is_block))
    return probes.assign(
        route=probes["key"].to_numpy() >> 32,
        key=probes["key"].to_numpy().astype(np.int32),
    )


def _resolve_hot_probes(probes: pd.DataFrame) -> pd.DataFrame:
    """Mark all windows of a hot key as anchors. Only its earliest block and latest probe still need matching."""
    codes, _ = pd.factorize(probes["key"])
    is_hot = probes["is_settled"] | (np.bincount(codes)[codes] > _HOT_KEY_THRESHOLD)
    hot_probes = (
        probes[is_hot].assign(is_settled=True).drop_duplicates().sort_values("doc")
    )
    representatives = pd.concat(
        [
            hot_probes[hot_probes["is_block"]].drop_duplicates("key"),
            hot_probes.drop_duplicates("key", keep="last"),
        ]
    )
    return pd.concat(
        [probes[~is_hot], hot_probes, representatives.assign(is_settled=False)],
        ignore_index=True,
    )


def _is_anchor(probes: pd.DataFrame) -> pd.Series:
    """Flag windows that match a block from an earlier document, and blocks whose key has such a match."""
    first_doc_by_key = (
        probes[probes["is_block"]].groupby("key", sort=False)["doc"].min()
    )
    key_indices = first_doc_by_key.index.get_indexer(probes["key"])
    is_match = (
        probes["doc"]
        > np.append(first_doc_by_key.to_numpy(), np.iinfo(np.int64).max)[key_indices]
    )
    return is_match | (probes["is_block"] & np.isin(key_indices, key_indices[is_match]))


def _extend_anchors(hashing: _WindowHasher, chunk: pa.RecordBatch) -> pd.DataFrame:
    """Return each text's distinct full-length windows that contain one of its anchors."""
    kernel = np.ones(hashing.window_words - hashing.block_words + 1, bool)
    keys, check_hashes = [], []
    for text, anchors in zip(
        encode_utf8(chunk["text"]), chunk["keys"].to_numpy(zero_copy_only=False)
    ):
        word_hashes = hashing.words(text)
        window_hashes = hashing.windows(word_hashes)
        is_anchor = np.isin(hashing.blocks(word_hashes).astype(np.int32), anchors)
        starts = np.flatnonzero(
            np.correlate(np.append(is_anchor, ~kernel), kernel)[: len(window_hashes)]
        )
        keys.append(window_hashes[starts])
        check_hashes.append(hashing.windows(word_hashes, half=1)[starts])
    extensions = _resolve_local_duplicates(
        build_entries(chunk, key=keys, check=check_hashes)
    )
    return extensions.assign(route=extensions["check"])


def _resolve_local_duplicates(extensions: pd.DataFrame) -> pd.DataFrame:
    """Mark duplicates of an earlier document in this batch as resolved, since no other batch can change that."""
    distinct = extensions.drop_duplicates()
    return distinct.assign(is_settled=distinct["is_settled"] | _is_duplicate(distinct))


def _is_duplicate(extensions: pd.DataFrame) -> pd.Series:
    return extensions["doc"] > extensions.groupby(["key", "check"], sort=False)[
        "doc"
    ].transform("min")


def _remove_duplicate_ranges(
    hashing: _WindowHasher, text: bytes, duplicate_keys: np.ndarray | None
) -> tuple[int, list[tuple], bytes]:
    """Merge duplicate windows into ranges and remove them along with their trailing whitespace.

    Returns the original word count, the ranges and the remaining text.
    """
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = np.append(
        True, (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    )
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if duplicate_keys is None:
        return len(word_starts), [], text

    window_starts = np.flatnonzero(
        np.isin(hashing.windows(hashing.words(text)), duplicate_keys)
    )
    is_gap = (
        np.diff(window_starts, prepend=-np.inf, append=np.inf) > hashing.window_words
    )
    range_starts = window_starts[is_gap[:-1]]
    range_ends = window_starts[is_gap[1:]] + hashing.window_words
    offsets = np.append(word_starts, len(text))
    kept_segments = (
        text[start:stop]
        for start, stop in zip(
            [0, *offsets[range_ends]], [*offsets[range_starts], len(text)]
        )
    )
    return (
        len(word_starts),
        list(zip(range_starts.tolist(), range_ends.tolist())),
        b"".join(kept_segments),
    )


def _deduplicate_text(
    hashing: _WindowHasher, text: Column, duplicate_keys: Column
) -> Column:
    @arrow_udf(
        "struct<n_words: bigint, ranges: array<struct<start: int, end: int>>, kept_text: string>"
    )
    def deduplicate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for chunk in chunks(texts):
                pairs = zip(
                    encode_utf8(texts[chunk]),
                    keys[chunk].to_numpy(zero_copy_only=False),
                )
                yield pa.array(
                    [_remove_duplicate_ranges(hashing, *pair) for pair in pairs],
                    _RESULT_TYPE,
                )

    return deduplicate_batches(text, duplicate_keys)


def remove_repeats(
    docs: DataFrame, window_words: int = 13, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Deduplicate substrings across documents, adding a `repeats` struct of `n_words`, `ranges` and `kept_text`.

    A word is a duplicate if it is part of `window_words` consecutive words that also occur in the original text
    of a document with a smaller id. Words are split on ASCII whitespace and compared without normalization.
    `ranges` holds the maximal runs of duplicate words (zero-based, end exclusive), and `kept_text` is the text
    with them removed. Each task processes the entries for about `bucket_bytes` of text at a time; this setting
    does not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are excluded from matching. Empty input
    returns no rows. Other columns are preserved; an existing `repeats` column is replaced.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = docs.sparkSession
    hashing = _WindowHasher(window_words)
    doc_id = col("doc_id").cast("bigint")
    text_hash = F.hash(text_or_empty())
    texts = docs.select(
        doc_id.alias("doc"), text_hash.alias("version"), text_or_empty().alias("text")
    ).where("doc IS NOT NULL")
    (total_bytes,) = texts.agg(coalesce(F.sum(octet_length("text")), lit(0))).first()
    n_buckets = total_bytes // bucket_bytes + 1

    probe_spec = MatchSpec(
        {"key": "int", "is_block": "boolean"},
        partial(_build_probes, hashing),
        _resolve_hot_probes,
        _is_anchor,
    )
    hash_fields = {"key": "bigint", "check": "bigint"}
    extension_spec = MatchSpec(
        hash_fields,
        partial(_extend_anchors, hashing),
        _resolve_local_duplicates,
        _is_duplicate,
    )
    workspace = Workspace(spark)
    anchors = workspace.table(find_matching_keys(texts, probe_spec, n_buckets))
    duplicates = workspace.table(
        find_matching_keys(texts.join(anchors, DOCUMENT_KEY), extension_spec, n_buckets)
    )
    workspace.keep_only(duplicates)

    docs = docs.drop("repeats")
    joined = docs.join(
        duplicates,
        (doc_id == duplicates["doc"]) & (text_hash == duplicates["version"]),
        "left",
    )
    return joined.select(
        docs["*"],
        _deduplicate_text(hashing, text_or_empty(), duplicates["keys"]).alias(
            "repeats"
        ),
    )
