import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    create_df,
    to_sorted_tuples,
)
from vitrine.llm.quality import (
    RiskControl,
    max_allowed_errors,
    apply_quality_rules,
    calibrate_thresholds,
)
from vitrine.llm.queries import quality_verdicts


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_allowed_errors(trials: int, rate: float, significance: float) -> int:
    cdf = 0.0
    for k in range(trials + 1):
        log_binomial_coeff = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        cdf += math.exp(
            log_binomial_coeff + k * math.log(rate) + (trials - k) * math.log(1 - rate)
        )
        if cdf > significance:
            return k - 1
    return trials


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, tmp_path, sample_dir
):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " \n", "é😀 ", "#|", "\r\n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(150)]
    rows += [*edge_case_rows(), *read_rows(sample_dir, "documents", "doc_id", "text")]
    verdicts = quality_verdicts(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert_same_rows(
        [row[:7] for row in verdicts], [reference_counts(*row) for row in rows]
    )
    assert all(
        row.kept is not row.base_failed and row.tolerance is None for row in verdicts
    )


@pytest.mark.parametrize(("rate", "significance"), [(0.05, 0.05), (0.3, 1e-6)])
def test_max_allowed_errors_matches_exact_binomial_tail(spark, rate, significance):
    trials = [0, 1, 58, 59, 93, 1000, 250_000]
    allowed_errors = evaluate_expression(
        spark, max_allowed_errors(col("v"), rate, significance), trials, "bigint"
    )
    assert allowed_errors == [
        reference_allowed_errors(n, rate, significance) for n in trials
    ]


def test_calibration_selects_strictest_threshold_per_stratum_within_bonferroni_bound(
    spark,
):
    rng = random.Random(1)
    noise_scales = {"narrow": 0.05, "wide": 0.15, None: 0.1}
    rows = [
        (stratum, round(rng.expovariate(1 / scale), 3))
        for stratum, scale in noise_scales.items()
        for _ in range(2000)
    ]
    schema = "doc_id bigint, text_hash bigint, stratum string, signals struct<noise: double>, base_failed boolean"
    signals = create_df(
        spark,
        schema,
        [
            (i, i, stratum, {"noise": noise}, False)
            for i, (stratum, noise) in enumerate(rows)
        ],
    )
    risk_control = RiskControl(min_tolerance=0, steps={"noise": 0.005})
    thresholds = calibrate_thresholds(
        signals, signals.select("doc_id", lit(1).alias("quality")), risk_control
    ).collect()

    assert {row.stratum for row in thresholds} == set(noise_scales)
    for row in thresholds:
        holdout = [
            noise
            for i, (stratum, noise) in enumerate(rows)
            if stratum == row.stratum and i % 5
        ]
        threshold = row.medians.noise + row.tolerance * 0.005 + 1e-9
        allowed_errors = reference_allowed_errors(
            len(holdout), 0.05, 0.05 / len(noise_scales)
        )
        assert (
            row.n_rejected
            == sum(noise > threshold for noise in holdout)
            <= allowed_errors
        )
        assert sum(noise > threshold - 0.005 for noise in holdout) > allowed_errors
        assert math.exp(-threshold / noise_scales[row.stratum]) <= 0.05


def test_low_quality_documents_are_rejected_only_in_strata_with_enough_labels(spark):
    # The low-quality texts are synthetic. Symbol-heavy text is normal in the "code" stratum.
    def generate_symbol_heavy_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "### ")

    high_quality_rows = [(i, generate_text(i, 60), None) for i in range(150)] + [
        (i, generate_symbol_heavy_text(i), "code") for i in range(200, 350)
    ]
    high_quality_rows += [(i, generate_text(i, 60), "rare") for i in range(400, 410)]
    high_quality_rows += [(i, generate_text(400, 60), "rare") for i in range(410, 600)]
    unlabelled_rows = [
        (1001, generate_symbol_heavy_text(1001), None),
        (1002, generate_text(1002, 60).upper(), None),
        (1003, generate_text(1003, 60), None),
        (1004, generate_symbol_heavy_text(1004), "code"),
        (1005, generate_symbol_heavy_text(1005), "rare"),
    ]
    invalid_labels = [(1001, 1), (1001, 0), (1002, None), (None, 1)]
    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        [*((row[0], 1) for row in high_quality_rows), *invalid_labels],
    )
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, high_quality_rows + unlabelled_rows)),
        labels,
    )
    assert to_sorted_tuples(result.filter("NOT kept"), "doc_id", "failed_rules") == [
        (1001, ("symbol_share", "non_letter_share")),
        (1002, ("capital_share",)),
    ]
    assert to_sorted_tuples(result.select("stratum", "tolerance").distinct()) == [
        ("code", 10),
        ("rare", None),
        (None, 10),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path)).collect() == []
