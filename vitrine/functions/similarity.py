"""Jaccard similarity and MinHash locality-sensitive hashing (LSH) for short texts."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    array_union,
    coalesce,
    greatest,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    xxhash64,
)

# With these settings, two sets share a band with probability 98% at Jaccard similarity 0.6, and 12% at 0.2.
LSH_BANDS = 16
HASHES_PER_BAND = 3


def normalize_nfkc(text: Column) -> Column:
    """Normalize text to Unicode NFKC, composing Hangul and converting full-width letters.

    Uses a pandas UDF because Spark has no built-in equivalent.
    """

    @pandas_udf("string")
    def nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return nfkc(coalesce(text, lit("")))


def letter_pairs(text: Column) -> Column:
    """Return the distinct alphanumeric character bigrams, ignoring case, whitespace and punctuation."""
    normalized = regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")
    return array_distinct(regexp_extract_all(normalized, lit("(?=(..|^.$))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    return array_size(array_intersect(left, right)) / greatest(
        array_size(array_union(left, right)), lit(1)
    )


def min_hash(elements: Column, *seeds: Column) -> Column:
    """Compute a set's MinHash. The collision probability for two sets equals their Jaccard similarity."""
    return array_min(transform(elements, lambda element: xxhash64(*seeds, element)))


def minhash_bands(elements: Column) -> Column:
    """Return an array of LSH band keys. Similar sets are likely to share at least one key."""

    def hash_band(band: Column) -> Column:
        return xxhash64(
            band,
            *(min_hash(elements, band, lit(row)) for row in range(HASHES_PER_BAND))
        )

    return transform(sequence(lit(1), lit(LSH_BANDS)), hash_band)
