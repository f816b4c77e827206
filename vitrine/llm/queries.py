"""Predefined corpus reports. Each applies one operator to every document in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from vitrine.llm.corpus import read_benchmark, read_documents, read_labels
from vitrine.llm.decontamination import find_contamination
from vitrine.llm.language import (
    fit_language_model,
    identify_language,
    public_vocabulary,
)
from vitrine.llm.license_notices import build_license_templates
from vitrine.llm.licenses import scan_licenses
from vitrine.llm.personal_data import SEED_DETECTORS, find_personal_data
from vitrine.llm.quality import apply_quality_rules
from vitrine.llm.secrets import SECRET_DETECTORS, scan_secrets
from vitrine.llm.simhash import group_near_duplicates
from vitrine.llm.spans import Detector
from vitrine.llm.substrings import remove_repeats
from vitrine.llm.tokenization import build_token_table
from vitrine.llm.toxicity import MAX_SEVERITY, fit_severity_model, score_toxicity
from vitrine.operators.rows import union_by_name


def _build_span_report(
    findings_df: DataFrame, spans_col: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Count and hash the spans matched by `detectors`, and list all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    detector_kinds = [detector.kind for detector in detectors]
    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in detector_kinds
    )
    digest = sha2(format_spans(filter_by_kind(*detector_kinds)), 256).alias(
        "base_sha256"
    )
    return findings_df.select(
        "doc_id", *counts, digest, format_spans(spans_col).alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licenses and their positions, one row per document id. Most documents have none."""
    docs_df = read_documents(spark, data_dir)
    licenses_df = scan_licenses(docs_df, build_license_templates(spark))
    match = struct("license", "containment", "start", "end").alias("match")
    by_document = union_by_name(
        [docs_df.select("doc_id"), licenses_df.select("doc_id", match)]
    ).groupBy("doc_id")
    matches_df = by_document.agg(sort_array(collect_set("match")).alias("matches"))
    names = array_distinct("matches.license")
    return matches_df.select(
        "doc_id",
        size(names).cast("long").alias("n_licenses"),
        array_join(names, ",").alias("licenses"),
        "matches",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the ids are held out of training to measure accuracy."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs_df.filter(~is_held_out), public_vocabulary())
    return identify_language(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""
    return _build_span_report(
        scan_secrets(read_documents(spark, data_dir)), "secrets", SECRET_DETECTORS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using the base rules and thresholds calibrated for its language."""
    results_df = apply_quality_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules, "tolerance"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document, compare the token ids with those of `sentencepiece`, and decode them back to text."""
    return build_token_table(read_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal identifiers in each document without exposing their values."""
    return _build_span_report(
        find_personal_data(read_documents(spark, data_dir)), "spans", SEED_DETECTORS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, its most likely grade, and whether it exceeds `MAX_SEVERITY`."""
    docs_df = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs_df, fit_severity_model(docs_df, read_labels(spark, data_dir))
    )
    return scored_df.select("doc_id", "toxicity.*").withColumn(
        "toxic", col("severity") > MAX_SEVERITY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier text, with a digest of the remaining words."""
    deduplicated_df = remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "repeats.*"
    )
    n_removed = aggregate(
        "ranges",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    remaining_words = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(remaining_words, 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", n_removed.alias("n_removed"), digest
    )
