"""Corpus table readers, row keys and tokenization helpers."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

# One or more characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: `doc_id`, `quality` (1 is good) and `toxic` (0 is non-toxic)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that training data must not contain: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a deterministic key from `doc_id` and a text hash, to distinguish rows with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def filter_by_row_keys(
    docs: DataFrame, selected_rows: DataFrame, how: str
) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the documents whose `row_key` is in `selected_rows`."""
    keys = selected_rows.select("row_key")
    return docs.join(keys, row_key() == keys["row_key"], how)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regex."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_ngrams(words: Column, length: int) -> Column:
    """Return all n-grams of `length` words as structs with fields `w0`, `w1` and so on.

    Zipping shifted slices supports codegen, unlike a higher-order function over the words.
    """
    ngram_count = greatest(size(words) - length + 1, lit(0))
    return arrays_zip(
        *(
            F.slice(words, offset + 1, ngram_count).alias(f"w{offset}")
            for offset in range(length)
        )
    )


def min_count_for_share(count: Column, share: float) -> Column:
    """Return `ceil(count * share)`, using decimal arithmetic to avoid floating-point error."""
    return ceil(count * lit(share).cast("decimal(7,6)")).cast("int")
