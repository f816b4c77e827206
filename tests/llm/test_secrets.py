"""Tests for secret detection and redaction. All credentials are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, evaluate_expression
from vitrine.llm.queries import secret_findings
from vitrine.llm.secrets import (
    EntropyRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)

RANDOM_KEY = "q7Zk2VxR9mLp4TnB8wYc3HdJ6sGf"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def found(
    spark, texts: list[str], rules: EntropyRules = EntropyRules()
) -> list[list[tuple]]:
    rows = scan_secrets(documents(spark, enumerate(texts)), rules).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_known_formats_match_regex_reference(spark, tmp_path, sample_dir):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += ["abc", "Z9Y8X7W6V5U4T3S2", "0a1b2c3d4e5f", "token=", "secret: '"]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(400)]
    rows += [*edge_case_rows(), (950, "é token=abcdef " * 5000), (951, "7" * 100_000)]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    report = secret_findings(spark, write_corpus(tmp_path, documents=rows)).drop(
        "spans"
    )
    assert_same_rows(report.collect(), [reference_report(*row) for row in rows])


@pytest.mark.parametrize("window", [2, 20])
def test_sliding_window_entropy_matches_brute_force(spark, window):
    def compute_entropy(substring: str) -> float:
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    rng = random.Random(window)
    texts = [
        "".join(rng.choices("aB3+/zZ09_-xyq"[: rng.randint(1, 14)], k=length))
        for length in range(1, 70)
    ]
    windows = (
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    )
    expected = [
        max(map(compute_entropy, substrings), default=None) for substrings in windows
    ]
    assert evaluate_expression(
        spark, max_window_entropy(col("v"), window), texts
    ) == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_substrings_using_character_class_thresholds(spark):
    padded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    upper_hex = "9F3A07C4E1B85D62A4F09C3E"
    assert found(spark, [f"😀 {padded_key} x", f"({upper_hex})", "z1" * 30]) == [
        [("entropy", padded_key)],
        [("entropy", upper_hex)],
        [],
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    assert (
        sum(spans == [("entropy", key)] for key, spans in zip(keys, found(spark, keys)))
        >= 295
    )


def test_allow_list_suppresses_only_entropy_spans(spark):
    benign_texts = [
        "123e4567-e89b-42d3-a456-9f6614174c0d",
        "quickBrownFoxJumpsOverLazyDog",
        "org/wiki/2019/Quick_brown-fox",
        "Zwoelfboxkampfjagdviertel",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert found(spark, [*benign_texts, "token=example1"]) == [
        *[[]] * len(benign_texts),
        [("assign", "token=example1")],
    ]
    assert all(found(spark, benign_texts[1:], EntropyRules(allow_list=())))


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    texts = [
        f"é😀 token = '{'ab12' * 8}' and {RANDOM_KEY}",
        "password=hunter22",
        "clean\ttext",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [
        "é😀 [REDACTED]' and [REDACTED]",
        "[REDACTED]",
        *texts[2:],
    ]
    assert not any(row.secrets for row in scan_secrets(redacted).collect())
    assert scan_secrets(docs.limit(0)).collect() == []
