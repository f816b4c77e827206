"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule's threshold is its median in a stratum plus a tolerance. The tolerance is chosen on a labelled
holdout as in Angelopoulos et al., "Learn then Test" (2021). Uses only built-in expressions; the texts are
read once and never shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    median,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    matches,
    text_or_empty,
    word_ngrams,
)
from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.sources.scratch import working_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Increase in each signal's threshold per unit of tolerance.
RULE_STEPS = {
    "symbol_share": 0.005,
    "capital_share": 0.03,
    "non_letter_share": 0.015,
    "duplicate_line_share": 0.03,
    "repeated_word_share": 0.02,
    "mean_word_length": 0.4,
}

_FOLDS = 5
_TERMS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class RiskControl:
    """With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.

    The guarantee covers good documents that pass the base rules. The tolerance never falls below
    `min_tolerance`, so that the error budget is not spent on ordinary text.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_tolerance: int = 10
    max_tolerance: int = 200
    steps: Mapping[str, float] = field(default_factory=RULE_STEPS.copy)


def _build_sorted_windows(words: Column) -> Column:
    """Return each window's word n-gram (`run`) and `start` offset, sorted so that equal n-grams are adjacent."""
    starts = sequence(lit(0), size(words))
    return sort_array(
        arrays_zip(
            word_ngrams(words, REPEAT_WINDOW).alias("run"), starts.alias("start")
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. `windows` must be sorted."""

    def is_duplicate(pair: Column) -> Column:
        field_names = (f"w{index}" for index in reversed(range(REPEAT_WINDOW)))
        return reduce(
            and_,
            (
                pair["one"]["run"][name] == pair["next"]["run"][name]
                for name in field_names
            ),
        )

    duplicates = F.filter(
        arrays_zip(
            windows.alias("one"), F.slice(windows, 2, size(windows)).alias("next")
        ),
        is_duplicate,
    )
    starts = evaluate_once(
        duplicates,
        lambda pairs: array_union(pairs["one"]["start"], pairs["next"]["start"]),
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda i: sequence(i, i + REPEAT_WINDOW - 1)))
        )
    )


def compute_text_metrics(docs_df: DataFrame, stratum_col: str) -> DataFrame:
    """Compute each row's text counts, its `base_failed` flag, and the `signals` used by the calibrated rules."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs_df.select(
        "doc_id", col(stratum_col).alias("stratum"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": matches(text, WHITESPACE_TOKEN_PATTERN),
            "lines": F.filter(
                split(text, "\n"), lambda x: x.rlike(WHITESPACE_TOKEN_PATTERN)
            ),
        }
    )
    counts_df = tokenized_df.withColumn(
        "windows", _build_sorted_windows(words)
    ).withColumns(
        {
            "text_hash": xxhash64(text),
            "n_words": size(words).cast("long"),
            "word_chars": length(array_join(words, "")).cast("long"),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "n_repeat_words": _count_repeated_words(col("windows")).cast("long"),
        }
    )
    ratios = {
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": (regexp_count(text, lit(r"\p{Lu}")), "word_chars"),
        "non_letter_share": (regexp_count(text, lit(r"[^\p{L}\p{M}\s]")), "word_chars"),
        "duplicate_line_share": ("n_dup_lines", size(lines)),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
    }
    # Rounding limits cardinality, which bounds the memory needed for an exact median.
    signals = [
        F.round(coalesce(try_divide(*operands), lit(0.0)), 3).alias(name)
        for name, operands in ratios.items()
    ]
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    rule_columns = {
        "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
        "signals": struct(*signals),
    }
    return counts_df.withColumns(rule_columns).drop("text", "words", "lines", "windows")


def max_allowed_errors(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none.

    Observing at most k errors rejects the hypothesis that the error rate is `rate` or more. The tail is summed
    only up to the mean, so `significance` must be below 0.5. Terms are summed in blocks to limit array size.
    """

    def build_state(log_term: Column, tail: Column, allowed: Column) -> Column:
        return struct(
            log_term.alias("log_term"), tail.alias("tail"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_term"])
        next_log_term = acc["log_term"] + log(
            (trials - k) / (k + 1) * (rate / (1 - rate))
        )
        return build_state(
            next_log_term, tail, when(tail <= significance, k).otherwise(acc["allowed"])
        )

    def add_block(acc: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, least(start + _TERMS_PER_BLOCK - 1, mean)), acc, add_term
        )

    mean = floor(trials * rate)
    initial_state = build_state(
        trials * math.log1p(-rate), lit(0.0), lit(-1).cast("long")
    )
    return aggregate(
        sequence(lit(0), mean, lit(_TERMS_PER_BLOCK)), initial_state, add_block
    )["allowed"]


def _null_safe_stratum_key() -> Column:
    """Wrap the stratum in a struct for use as a null-safe join key."""
    return struct("stratum").alias("stratum_key")


def _required_tolerances(risk: RiskControl) -> dict[str, Column]:
    """Return the minimum tolerance at which a document passes each rule."""
    return {
        name: ceil(F.round((col("signals")[name] - col("medians")[name]) / step, 6))
        for name, step in risk.steps.items()
    }


def calibrate_thresholds(
    metrics_df: DataFrame, labels_df: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Return `medians`, `tolerance`, `n_holdout` and `n_rejected` per stratum whose holdout supports the guarantee.

    The holdout is four fifths of the good documents, deduplicated by text; the medians
    come from all other documents not labelled bad. Tolerances are tested from loose to strict with an
    exact binomial test. Fixed-sequence testing needs no multiple-testing correction, and the significance level
    is divided among the strata (Bonferroni).
    """
    if not (0 < risk.max_false_rejection < 1 and 0.5 < risk.confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.min(col("quality").cast("int")) == 1).alias("is_good")
    )
    eligible_df = metrics_df.filter(~col("base_failed")).select(
        "doc_id", _null_safe_stratum_key(), "text_hash", "signals"
    )
    calibration_df = eligible_df.join(doc_labels_df, "doc_id", "left").filter(
        "is_good IS NOT FALSE"
    )
    is_held_out = col("is_good").isNotNull() & (pmod("text_hash", lit(_FOLDS)) != 0)

    medians = struct(
        *(median(col("signals")[name]).alias(name) for name in risk.steps)
    ).alias("medians")
    strata_df = working_table(
        calibration_df.filter(~is_held_out).groupBy("stratum_key").agg(medians)
    )
    holdout_df = (
        calibration_df.filter(is_held_out)
        .select("stratum_key", "text_hash", "signals")
        .distinct()
    )
    holdout_df = broadcast_or_skew_join(
        holdout_df, strata_df, ["stratum_key"], "inner", spread_by=["text_hash"]
    )
    required_tolerance = least(
        greatest(lit(risk.min_tolerance), *_required_tolerances(risk).values()),
        lit(risk.max_tolerance + 1),
    )
    histogram_df = holdout_df.groupBy(
        "stratum_key", "medians", required_tolerance.alias("tolerance")
    ).count()

    stratum_window = Window.partitionBy("stratum_key")
    n_holdout = F.sum("count").over(stratum_window)
    n_rejected = n_holdout - F.sum("count").over(stratum_window.orderBy("tolerance"))
    rejections_df = histogram_df.withColumns(
        {"n_holdout": n_holdout, "n_rejected": n_rejected}
    )
    candidates = sort_array(collect_list(struct("tolerance", "n_rejected"))).alias(
        "rungs"
    )
    candidates_df = rejections_df.groupBy("stratum_key", "medians", "n_holdout").agg(
        candidates
    )

    significance = (1 - risk.confidence) / max(strata_df.count(), 1)
    max_errors = max_allowed_errors(
        col("n_holdout"), risk.max_false_rejection, significance
    )
    valid_candidates = evaluate_once(
        max_errors,
        lambda limit: F.filter(
            "rungs", lambda candidate: candidate["n_rejected"] <= limit
        ),
    )
    strictest_df = candidates_df.select(
        "stratum_key.stratum",
        "medians",
        "n_holdout",
        inline(F.slice(valid_candidates, 1, 1)),
    )
    return strictest_df.filter(col("tolerance") <= risk.max_tolerance)


def apply_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `tolerance`, `failed_rules` and `kept` for each input row.

    `labels_df` has `doc_id` and `quality` (1 for good). Null labels are ignored, and conflicts resolve to the
    lowest label. A stratum with too few good labels has a null tolerance and uses only the base rules.

    Null stratum values form their own stratum. A null or empty text has no words and fails the base rules; long
    texts are not truncated. A signal equal to its threshold passes. Null ids and duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    metrics_df = working_table(compute_text_metrics(docs_df, stratum_col))
    thresholds_df = working_table(
        calibrate_thresholds(metrics_df, labels_df, risk).select(
            _null_safe_stratum_key(), "medians", "tolerance"
        )
    )
    joined_df = broadcast_or_skew_join(
        metrics_df.select("*", _null_safe_stratum_key()),
        thresholds_df,
        ["stratum_key"],
        "left",
        ["doc_id"],
    )
    failed_rules = [
        when(required > col("tolerance"), name)
        for name, required in _required_tolerances(risk).items()
    ]
    results_df = joined_df.select(
        *metrics_df.columns,
        "tolerance",
        array_compact(array(*failed_rules)).alias("failed_rules"),
    )
    return results_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )
