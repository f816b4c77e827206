"""License scans: MinHash bands over overlapping windows propose templates, and exact containment confirms them.

Templates are sorted into scales by length, and each scale has windows of its own size, so that a short
notice is not drowned in a long window. A window is hashed without the shingles that no template has.
That changes no containment, raises the similarity of every true match, and leaves most windows empty,
so that only a sliver of the corpus is shuffled. Built-in expressions only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vitrine.llm.corpus import (
    matches,
    min_count_for_share,
    row_key,
    text_or_empty,
    word_ngrams,
)
from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.operators.rows import keep_first
from vitrine.sources.scratch import working_table

_STRIDES_PER_WINDOW = 3
_MAX_BROADCAST_SHINGLES = 1_000_000


@dataclass(frozen=True)
class LicenseSearchConfig:
    """A window matches a template if it holds `min_containment` of the template's distinct shingles.

    Each scale gets as many bands as it takes to miss such a window with at most `miss_probability`.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    rows_per_band: int = 2
    miss_probability: float = 1e-4

    def bands_for(self, similarity: Column) -> Column:
        """The bands with which sets of this Jaccard similarity collide with the required probability."""
        return ceil(
            math.log(self.miss_probability)
            / log1p(-F.pow(similarity, self.rows_per_band))
        ).cast("int")


def _extract_words() -> Column:
    return matches(lower(text_or_empty()), r"[\p{L}\p{N}]+").alias("words")


def _build_shingle(run: Column, search: LicenseSearchConfig) -> Column:
    return concat_ws(" ", *(run[f"w{place}"] for place in range(search.shingle_words)))


def _compute_band_keys(search: LicenseSearchConfig) -> Column:
    """One key per band of the MinHash signature of `shingles`."""

    def min_hash(band: Column, row: int) -> Column:
        return array_min(
            transform("shingles", lambda shingle: xxhash64(band, lit(row), shingle))
        )

    def key(band: Column) -> Column:
        return xxhash64(
            "stride",
            band,
            *(min_hash(band, row) for row in range(search.rows_per_band)),
        )

    return explode(transform(sequence(lit(1), "bands"), key)).alias("band_key")


def _prepare_templates(templates: DataFrame, search: LicenseSearchConfig) -> DataFrame:
    """Give each template the stride whose windows overlap by its whole length."""
    named = templates.filter(col("license").isNotNull()).select(
        "license", _extract_words()
    )
    shingles = transform(
        word_ngrams(col("words"), search.shingle_words),
        lambda run: _build_shingle(run, search),
    )
    usable = (
        named.select("license", shingles.alias("shingles"))
        .filter(size("shingles") > 0)
        .distinct()
    )
    least_stride = ceil(size("shingles") / (_STRIDES_PER_WINDOW - 1))
    return usable.select(
        "license",
        xxhash64("license", "shingles").alias("template"),
        F.pow(2, ceil(log2(least_stride))).cast("int").alias("stride"),
        array_distinct("shingles").alias("shingles"),
        min_count_for_share(
            size(array_distinct("shingles")), search.min_containment
        ).alias("needed"),
    )


def _compute_scale_params(
    templates: DataFrame, search: LicenseSearchConfig
) -> DataFrame:
    """Per stride: the fewest shingles that any match has, and the bands for the least similar match."""
    largest_union = (
        size("shingles") + _STRIDES_PER_WINDOW * col("stride") - col("needed")
    )
    bands = search.bands_for(F.min(col("needed") / largest_union))
    # Strides are powers of two, so there are at most 31 rows.
    return broadcast(
        templates.groupBy("stride").agg(
            F.min("needed").alias("fewest"), bands.alias("bands")
        )
    )


def _build_candidate_windows(
    docs: DataFrame,
    templates: DataFrame,
    scales: DataFrame,
    search: LicenseSearchConfig,
) -> DataFrame:
    """The windows with enough template shingles to match, each with those shingles and their `places`."""
    vocabulary = templates.select(explode("shingles").alias("shingle")).distinct()
    runs = posexplode(word_ngrams(col("words"), search.shingle_words)).alias(
        "position", "run"
    )
    numbered = docs.select(row_key(), _extract_words()).select("row_key", runs)
    placed = numbered.select(
        "row_key", "position", _build_shingle(col("run"), search).alias("shingle")
    )
    known = broadcast_or_skew_join(
        placed,
        vocabulary,
        ["shingle"],
        "left_semi",
        ["row_key"],
        _MAX_BROADCAST_SHINGLES,
    )

    strides = lit(sorted(scale.stride for scale in scales.collect())).cast("array<int>")
    last_window = floor(col("position") / col("stride"))
    covering = sequence(
        greatest(last_window - (_STRIDES_PER_WINDOW - 1), lit(0)), last_window
    )
    members = known.withColumn("stride", explode(strides)).withColumn(
        "window", explode(covering)
    )
    places = collect_set(struct("position", "shingle")).alias("places")
    windows = members.groupBy("row_key", "stride", "window").agg(
        sort_array(places).alias("places")
    )
    filled = windows.withColumn("shingles", array_distinct("places.shingle")).join(
        scales, "stride"
    )
    return filled.filter(size("shingles") >= col("fewest")).drop("window").distinct()


def _find_verified_matches(
    contents: DataFrame,
    templates: DataFrame,
    scales: DataFrame,
    search: LicenseSearchConfig,
) -> DataFrame:
    """Retrieve templates for each distinct window content by its bands, and check the containment exactly."""
    index = templates.join(scales, "stride").select(
        "template", _compute_band_keys(search)
    )
    probes = contents.select("stride", "shingles", _compute_band_keys(search))
    proposed = (
        broadcast_or_skew_join(probes, index, ["band_key"], "inner", ["shingles"])
        .drop("band_key")
        .distinct()
    )
    wanted = templates.select(
        "template", "license", "needed", col("shingles").alias("wanted")
    )
    compared = broadcast_or_skew_join(
        proposed, wanted, ["template"], "inner", ["shingles"]
    )
    shared = compared.withColumn("shared", array_intersect("wanted", "shingles"))
    containment = (size("shared") / size("wanted")).alias("containment")
    evidence = (2 * size("shared") - size("wanted")).alias("evidence")
    confirmed = shared.filter("size(shared) >= needed")
    return confirmed.select(
        "stride", "shingles", "license", "shared", containment, evidence
    )


def _drop_dominated_matches(found: Column) -> Column:
    """Drop a match whose words another license explains better, as with two versions of one notice.

    The other must cover most of the match, or all of it if the match lacks nothing of its template.
    """

    def outdoes(other: Column, match: Column) -> Column:
        covered = size(array_intersect(match["positions"], other["positions"])) / size(
            match["positions"]
        )
        is_explained = when(match["containment"] < 1, covered > 0.5).otherwise(
            covered == 1
        )
        return (other["evidence"] > match["evidence"]) & is_explained

    return F.filter(
        found, lambda match: ~exists(found, lambda other: outdoes(other, match))
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    search: LicenseSearchConfig = LicenseSearchConfig(),
) -> DataFrame:
    """One row per document and license that it states: `doc_id`, `license`, `containment`, `start` and `end`.

    `templates` has `license` and `text`, with any number of wordings per license. Case and punctuation are
    ignored. `start` and `end` count words from 0, the end exclusive, and belong to the best match, or to
    the first of equally good ones. A match counts for the template's shingles that it has, less those that it
    lacks, so a whole text beats a sentence of it. Licenses that tie on the same words are all reported.

    Texts of any length are scanned whole. Null and empty texts, templates without a name or shorter than a
    shingle, and empty tables match nothing. A null id is reported as such, rows equal in id and text count
    once, and other columns are ignored.
    """
    templates = working_table(_prepare_templates(templates, search))
    scales = _compute_scale_params(templates, search)
    windows = working_table(_build_candidate_windows(docs, templates, scales, search))
    contents = windows.select("stride", "bands", "shingles").distinct()
    verified = working_table(
        _find_verified_matches(contents, templates, scales, search)
    )

    positions = F.filter(
        "places", lambda place: array_contains("shared", place["shingle"])
    )["position"]
    located = broadcast_or_skew_join(
        windows, verified, ["stride", "shingles"], "inner", ["row_key"]
    ).select(
        "row_key",
        "license",
        "containment",
        "evidence",
        positions.alias("positions"),
        array_min(positions).alias("start"),
        (array_max(positions) + search.shingle_words).alias("end"),
    )
    best = keep_first(
        located,
        ["row_key", "license"],
        [-col("evidence"), -col("containment"), "start", "end"],
    )
    found = collect_list(
        struct("license", "containment", "start", "end", "evidence", "positions")
    ).alias("found")
    stated = (
        best.groupBy("row_key")
        .agg(found)
        .select("row_key.doc_id", inline(_drop_dominated_matches(col("found"))))
    )
    return stated.drop("evidence", "positions")
