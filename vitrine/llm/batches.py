"""Helpers for processing Arrow text batches in size-bounded chunks within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from vitrine.session import set_conf_if_unset

CHUNK_BYTES = 4 << 20

# A batch can exceed this limit by one row. Buffers grow by doubling, so keep it just below a power of two.
BATCH_BYTES = 4_000_000

# Matches the seed of Spark's `xxhash64`, so strings hash identically in Python and Spark.
HASH_SEED = 42


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    The default limit is 64 MB. Each task holds several copies of a batch across the JVM and its Python worker,
    all of them off-heap.
    """
    set_conf_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `chunk_bytes` of text each, never splitting a text.

    Arrow's allocator retains freed memory, so unused memory is released after each chunk.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, stop in pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks using an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    return apply_in_chunks(text)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, whose `lower` and `split` methods only act on ASCII."""
    return texts.cast(pa.binary()).to_pylist()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of `length` words."""
    ngrams = zip(*(words[offset:] for offset in range(length)))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, ngrams), repeat(HASH_SEED)),
        np.uint64,
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: occurrence `i` is `distinct[codes[i]]`, from the text at index `rows[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into lowercase words of letters and marks, running the costly regex once per distinct token."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = pc.dictionary_encode(tokens.flatten())
    token_parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\p{L}\p{M}]+"
    )
    words = pc.dictionary_encode(token_parts.flatten())
    words_by_token = pa.ListArray.from_arrays(token_parts.offsets, words.indices).take(
        encoded_tokens.indices
    )
    codes = words_by_token.flatten().to_numpy()
    row_indices = (
        pc.list_parent_indices(tokens)
        .take(pc.list_parent_indices(words_by_token))
        .to_numpy()
    )
    is_word = codes != pc.index(words.dictionary, "").as_py()
    return TokenizedWords(words.dictionary, codes[is_word], row_indices[is_word])
