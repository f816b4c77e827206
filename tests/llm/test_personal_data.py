"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows
from vitrine.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from vitrine.llm.queries import personal_data_findings


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    matches_by_kind = {
        kind: [
            match for match in re.finditer(pattern, text or "") if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_FORMATS.items()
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


def discovered(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, enumerate(texts)), config).collect()
    findings = {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
    }
    return {(kind, value) for kind, value in findings if kind not in PII_FORMATS}


def test_validated_formats_match_regex_reference(spark, tmp_path, sample_dir):
    fragments = [
        "ann",
        "_b",
        "@",
        "x.org",
        "@a.b",
        ".",
        ".",
        "1",
        "25",
        "256",
        "000000000007",
        "1.2.3",
        "+1",
        "-",
        " ",
    ]
    fragments += ["(555)", "4111 1111 1111 1111", "99999999999", "😀", "\n", ", "]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(500)]
    rows += [
        *edge_case_rows(),
        (950, "é a@b.cd " * 4000),
        (951, "7-" * 50_000),
        (952, "a@" + "b." * 50_000),
    ]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    report = personal_data_findings(spark, write_corpus(tmp_path, documents=rows)).drop(
        "spans"
    )
    assert_same_rows(report.collect(), [reference_report(*row) for row in rows])


def test_discovered_identifiers_seed_patterns_in_next_bootstrap_round(spark):
    seed_texts = [f"Please dial +1 202 555 01{n:02d} today" for n in range(40)]
    texts_with_both_patterns = [
        f"Please dial 555-02{n:02d} today. Unser Telefon 555-02{n:02d} hilft"
        for n in range(10)
    ]
    texts = [
        *seed_texts,
        *texts_with_both_patterns,
        "Unser Telefon 030 1234567 hilft",
        "Order number 7654321 has shipped",
    ]
    first_round_findings = {("likely_phone", f"555-02{n:02d}") for n in range(10)}
    assert discovered(spark, texts, BootstrapConfig(rounds=1)) == first_round_findings
    assert discovered(spark, texts) == first_round_findings | {
        ("likely_phone", "030 1234567")
    }


def test_bootstrap_rejects_ambiguous_and_single_seed_patterns(spark):
    ambiguous_texts = [
        f"see user{n}@example.org or see 10.0.0.{n} or" for n in range(30)
    ]
    duplicate_texts = ["write to ann@example.org now"] * 50
    assert (
        discovered(
            spark,
            [
                *ambiguous_texts,
                *duplicate_texts,
                "see AB-123456 or",
                "write to CD-654321 now",
            ],
        )
        == set()
    )


def test_redaction_preserves_rows_and_columns(spark):
    rows = [
        (1, "é ann@example.org, 10.0.0.1"),
        (1, "clean"),
        (None, "+1 202 555 0100"),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    expected = [
        *[(1, "é [REDACTED], [REDACTED]")] * 2,
        rows[1],
        (None, "[REDACTED]"),
        *rows[3:],
    ]
    assert_same_rows(redacted.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
