import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    create_df,
    to_sorted_tuples,
)
from vitrine.llm.license_notices import (
    HEADERS,
    NOTICES,
    build_license_templates,
    load_license_texts,
)
from vitrine.llm.licenses import LicenseSearchConfig, scan_licenses
from vitrine.llm.queries import document_licenses


def create_templates_df(spark, rows):
    return create_df(spark, "license string, text string", rows)


def shingle_set(text: str) -> set[tuple]:
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_sample_licenses_match_substring_search(spark, sample_dir):
    def find_expected_licenses(text: str) -> str:
        names = (
            name
            for name, notices in NOTICES.items()
            if any(notice.lower() in text.lower() for notice in notices)
        )
        return ",".join(sorted(names))

    expected = [
        (doc_id, find_expected_licenses(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    actual = dict(
        document_licenses(spark, sample_dir).select("doc_id", "licenses").collect()
    )
    assert (
        len(actual) == len(expected) and sum(bool(names) for _, names in expected) > 10
    )
    assert all(actual[doc_id] == names for doc_id, names in expected)


def test_fuzzy_matches_agree_with_exact_containment_across_template_sizes(
    spark, distributed
):
    rng = random.Random(0)
    templates = {
        f"size-{size}": generate_text(-size, size) for size in (3, 7, 12, 34, 35, 150)
    }
    rows, expected = [], []
    for doc_id in range(1000, 1240):
        name = rng.choice(sorted(templates))
        passage = " ".join(
            "edit" if rng.random() < 0.06 else word for word in templates[name].split()
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(300))} {passage} {generate_text(2 * doc_id, 20)}",
            )
        )
        containment = len(shingle_set(passage) & shingle_set(templates[name])) / len(
            shingle_set(templates[name])
        )
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    matches = scan_licenses(
        documents(spark, rows), create_templates_df(spark, templates.items())
    )
    assert_same_rows(
        matches.select("doc_id", "license", "containment").collect(), expected
    )
    assert 100 < len(expected) < 220


def test_distant_template_fragments_do_not_match(spark):
    words = generate_text(1, 20).split()
    fragmented_text = " ".join([*words[:11], generate_text(2, 200), *words[9:]])
    assert scan_licenses(
        documents(spark, [(1, fragmented_text)]),
        create_templates_df(spark, [("a", " ".join(words))]),
    ).isEmpty()


@pytest.mark.parametrize("rows_per_band", [1, 2, 3])
def test_lsh_band_count_is_minimal_for_target_miss_probability(spark, rows_per_band):
    config = LicenseSearchConfig(rows_per_band=rows_per_band)
    similarities = [0.1, 0.25, 0.66]
    for similarity, n_bands in zip(
        similarities,
        evaluate_expression(spark, config.bands_for(col("v")), similarities, "double"),
    ):
        band_miss_probability = 1 - similarity**rows_per_band
        assert (
            band_miss_probability**n_bands
            <= config.miss_probability
            < band_miss_probability ** (n_bands - 1)
        )


def test_selects_best_matching_version_and_fully_scans_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (
            1,
            "This work is LICENSED under the GNU General-Public License (version 2).\nAll rights reserved!",
        ),
        (2, f"{generate_text(906, 30_000)} Released under the MIT License"),
        *[(None, "All rights reserved. All rights reserved.")] * 2,
    ]
    assert to_sorted_tuples(
        scan_licenses(
            with_conflicting_columns(documents(spark, rows)),
            build_license_templates(spark),
        )
    ) == [
        (1, "GPL-2.0", 1.0, 3, 12),
        (1, "LicenseRef-All-Rights-Reserved", 1.0, 12, 15),
        (2, "MIT", 1.0, 30_000, 30_005),
        (None, "LicenseRef-All-Rights-Reserved", 1.0, 0, 3),
    ]


def test_full_texts_and_headers_match_only_their_own_license(spark):
    texts = load_license_texts()
    cases = [([name], text) for name, text in [*texts.items(), *HEADERS.items()]]
    cases += [([name], text) for name, notices in NOTICES.items() for text in notices]
    # The copyright holder and the edits are synthetic test data.
    cases += [
        (
            ["BSD-3-Clause"],
            texts["BSD-3-Clause"].replace(
                "the copyright holder", "Tolvane Paper Works"
            ),
        ),
        (["MIT"], texts["MIT"].replace("hereby granted, free of charge", "given")),
        (
            ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"],
            f"All rights reserved. {texts['BSD-2-Clause']}",
        ),
        (["GPL-2.0", "GPL-3.0"], f"{HEADERS['GPL-2.0']} {HEADERS['GPL-3.0']}"),
    ]
    docs = documents(
        spark,
        [(i, f"{generate_text(i, 30)} {text}") for i, (_, text) in enumerate(cases)],
    )
    matches = (
        scan_licenses(docs, build_license_templates(spark))
        .select("doc_id", "license")
        .collect()
    )
    assert sorted(map(tuple, matches)) == [
        (i, name) for i, (names, _) in enumerate(cases) for name in names
    ]


def test_reports_tied_templates_and_ignores_invalid_templates(spark):
    docs = documents(spark, [(1, "free for all")])
    template_rows = [
        ("a", "free for all"),
        ("a", "Free, for all"),
        ("b", "free for all"),
        ("c", "free"),
        ("d", None),
    ]
    assert to_sorted_tuples(
        scan_licenses(
            docs, create_templates_df(spark, [*template_rows, (None, "free for all")])
        ),
        "license",
    ) == [("a",), ("b",)]
    assert scan_licenses(docs, create_templates_df(spark, [])).isEmpty()
    assert scan_licenses(
        docs.limit(0), create_templates_df(spark, template_rows)
    ).isEmpty()
