"""Benchmark decontamination as a prefix-filtered set join, based on Xiao et al., "PPJoin" (2008).

Each window of a benchmark item is a set of shingles with their offsets. A document span that meets the
containment threshold must include one of the window's rarest shingles in the corpus, so only those generate
candidates. This avoids joining a common phrase to every window that contains it. Texts are read once and never
shuffled; all later steps work on the postings of the benchmark's shingles.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitrine.llm.batches import encode_utf8, map_texts, shingle_hashes
from vitrine.llm.corpus import (
    lower_ascii,
    filter_by_row_keys,
    matches,
    min_count_for_share,
    row_key,
    text_or_empty,
)
from vitrine.llm.spans import merge_ranges
from vitrine.operators.joins import broadcast_if_small, broadcast_or_skew_join
from vitrine.sources.scratch import working_table

# Matches lowercase ASCII letters, digits and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Equivalent tokenization for UTF-8 bytes: lowercases A-Z and maps every delimiter byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 0x20
    for byte in bytes(range(256)).lower()
)

_MAX_BROADCAST_SHINGLES = 1_000_000

_BLOOM_BITS_PER_SHINGLE = 1024
_MAX_BLOOM_BITS = 1 << 28

_CANDIDATE_TYPE = pa.struct({"position": pa.int32(), "shingle": pa.string()})
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int32(), "suspects": pa.list_(_CANDIDATE_TYPE)}
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap settings. A window matches where a document has `min_containment` of its shingles at the same offsets.

    A threshold of 1 requires an exact match; lower values allow word substitutions. An item shorter than
    `window_words` forms a single window, and a window shorter than `shingle_words` forms a single shingle.
    """

    window_words: int = 10
    shingle_words: int = 4
    min_containment: float = 1.0


def _tokenize_text() -> Column:
    return matches(lower_ascii(text_or_empty()), WORD_PATTERN).alias("words")


def _runs(words: Column, length: int) -> Column:
    """Return all n-grams of `length` words, or a single n-gram of all words if the input is shorter."""
    starts = sequence(lit(1), greatest(size(words) - length + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, length))


def _window_shingles(config: OverlapConfig) -> Column:
    return transform(
        _runs(col("window"), config.shingle_words), lambda ngram: array_join(ngram, " ")
    )


def _min_matching_shingles(config: OverlapConfig) -> Column:
    return min_count_for_share(size(_window_shingles(config)), config.min_containment)


def _build_bloom_filter(benchmark_shingles: DataFrame, n_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark shingles. `n_bits` must be a power of two."""
    slots = benchmark_shingles.select(
        pmod(xxhash64("shingle"), lit(n_bits)).alias("slot")
    )
    blocks = slots.groupBy(expr("slot DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    block_indices, bitmasks = (column.to_numpy() for column in blocks.toArrow().columns)
    bloom_filter = np.zeros(n_bits // 64, np.uint64)
    bloom_filter[block_indices] = bitmasks.view(np.uint64)
    return bloom_filter


def _scan_candidate_shingles(
    docs: DataFrame, benchmark_shingles: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each row's `n_words` and its shingles that pass the benchmark Bloom filter (`suspects`).

    The filter has a bounded size and no false negatives. A larger benchmark only adds false positives.
    """
    counts_by_length = dict(
        benchmark_shingles.groupBy(least(size("window"), lit(config.shingle_words)))
        .count()
        .collect()
    )
    n_bits = min(
        _BLOOM_BITS_PER_SHINGLE << sum(counts_by_length.values()).bit_length(),
        _MAX_BLOOM_BITS,
    )
    bloom_filter = _build_bloom_filter(benchmark_shingles, n_bits)

    def scan_text(text: bytes) -> tuple[int, list[tuple[int, bytes]]]:
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        candidates = []
        for length in counts_by_length:
            block_indices, bit_offsets = np.divmod(
                shingle_hashes(words, length) % n_bits, 64
            )
            starts = np.flatnonzero(
                bloom_filter[block_indices] >> bit_offsets & 1
            ).tolist()
            candidates += [
                (start, b" ".join(words[start : start + length])) for start in starts
            ]
        return len(words), candidates

    result_type = (
        "struct<n_words: int, suspects: array<struct<position: int, shingle: string>>>"
    )
    scan_result = map_texts(
        text_or_empty(),
        lambda texts: pa.array(map(scan_text, encode_utf8(texts)), _SCAN_RESULT_TYPE),
        result_type,
    )
    return docs.select(row_key(), scan_result.alias("sieved")).select(
        "row_key", "sieved.*"
    )


def _build_postings(scanned: DataFrame, benchmark_shingles: DataFrame) -> DataFrame:
    """Return the document positions of benchmark shingles, dropping Bloom filter false positives."""
    candidates = scanned.select("row_key", "n_words", inline("suspects"))
    vocabulary = benchmark_shingles.select("shingle").distinct()
    postings = broadcast_or_skew_join(
        candidates,
        vocabulary,
        ["shingle"],
        "left_semi",
        ["row_key"],
        _MAX_BROADCAST_SHINGLES,
    )
    return postings.distinct()


def _select_prefix_shingles(
    benchmark_shingles: DataFrame, postings: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number that a match may be missing."""
    frequencies = broadcast_or_skew_join(
        benchmark_shingles,
        postings.groupBy("shingle").count(),
        ["shingle"],
        "left",
        ["window"],
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    max_missing = size(_window_shingles(config)) - _min_matching_shingles(config)
    prefixes = frequencies.withColumn("rarity", rarity_rank).filter(
        col("rarity") <= max_missing + 1
    )
    return prefixes.filter(col("count") > 0).select("window", "offset", "shingle")


def _find_occurrences(
    prefixes: DataFrame, postings: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Align each window on its prefix shingles, drop out-of-bounds alignments, and verify the rest."""
    prefix_matches = broadcast_or_skew_join(
        postings, prefixes, ["shingle"], "inner", ["row_key"]
    )
    aligned = prefix_matches.withColumn("start", col("position") - col("offset"))
    max_start = col("n_words") - size("window")
    candidates = aligned.filter(
        (max_start >= 0) & col("start").between(0, max_start)
    ).select("row_key", "start", "window")

    expected = candidates.distinct().select(
        "*", posexplode(_window_shingles(config)).alias("offset", "shingle")
    )
    expected_positions = expected.withColumn("position", col("start") + col("offset"))
    matched = expected_positions.join(
        postings, ["row_key", "position", "shingle"], "left_semi"
    )
    return (
        matched.groupBy(*candidates.columns)
        .count()
        .filter(col("count") >= _min_matching_shingles(config))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the benchmark overlap of each input row: `doc_id`, `row_key`, `n_words`, `hits`, `n_hit` and `items`.

    `benchmark` has `item_id` and `text`. `hits` are the merged word ranges (zero-based, end-exclusive)
    covered by matching windows, `n_hit` is their total word count, and `items` are the sorted ids of the
    matched items. A window shared by several items reports all of them.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with a null
    id produce hits but are not listed; duplicate items are listed once. Documents with null ids and duplicate
    documents each keep their row. An empty benchmark yields no hits, empty `docs` yields no rows, and other
    columns are ignored.
    """
    if not 0 < config.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select("item_id", _tokenize_text()).filter(size("words") > 0)
    windows = items.select(
        "item_id", explode(_runs(col("words"), config.window_words)).alias("window")
    )
    windows = working_table(windows.distinct())
    exploded_shingles = posexplode(_window_shingles(config)).alias("offset", "shingle")
    benchmark_shingles = (
        windows.select("window").distinct().select("window", exploded_shingles)
    )

    scanned = working_table(_scan_candidate_shingles(docs, benchmark_shingles, config))
    postings = working_table(_build_postings(scanned, benchmark_shingles))
    occurrences = _find_occurrences(
        working_table(_select_prefix_shingles(benchmark_shingles, postings, config)),
        postings,
        config,
    )

    span = struct("start", (col("start") + size("window")).alias("end"))
    by_doc = broadcast_or_skew_join(
        occurrences, windows, ["window"], "inner", ["row_key"]
    ).groupBy("row_key")
    doc_hits = by_doc.agg(
        sort_array(collect_set(span)).alias("covered"),
        collect_set("item_id").alias("items"),
    )
    doc_hits = doc_hits.select(
        "row_key", merge_ranges(col("covered")).alias("hits"), "items"
    )

    hits = coalesce("hits", array())
    return scanned.join(doc_hits, "row_key", "left").select(
        "row_key.doc_id",
        "row_key",
        col("n_words").cast("long"),
        hits.alias("hits"),
        aggregate(
            hits, lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
        ).alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows for which `find_contamination` reports a hit, preserving all columns.

    Texts are shuffled only if there are too many contaminated row keys to broadcast.
    """
    contaminated = working_table(
        find_contamination(docs, benchmark, config)
        .filter("n_hit > 0")
        .select("row_key")
    )
    return filter_by_row_keys(docs, broadcast_if_small(contaminated), "left_anti")
