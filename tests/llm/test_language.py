import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from vitrine.llm.language import fit_language_model, identify_language
from vitrine.llm.lattice import Vocabulary
from vitrine.llm.queries import document_languages

PIECES = ["▁", "a", "b", "é", "▁a", "ab", "ba", "▁abab", "aaa", "bé"]
WORDS = ["a", "abab", "baaaab", "ébé", "ababaaba"]


def enumerate_segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text.removeprefix(piece))
            )


def test_forward_backward_matches_brute_force_enumeration():
    vocabulary = Vocabulary(PIECES)
    probabilities = np.random.default_rng(0).uniform(0.01, 0.3, (vocabulary.size, 2))
    ((_, lattice),) = vocabulary.lattices(pa.array(WORDS))

    likelihoods, expected_counts = [], Counter()
    for word in WORDS:
        paths = list(enumerate_segmentations("▁" + word))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            for piece_id in path:
                expected_counts[piece_id] += (
                    probabilities[path, 0].prod() / likelihoods[-1][0]
                )

    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    posteriors = lattice.edge_posteriors(np.log(probabilities[lattice.pieces, 0]))
    assert np.bincount(lattice.pieces, posteriors) == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(PIECES))]
    )


def test_training_likelihood_increases_with_iterations(spark):
    docs = documents(spark, [(1, " ".join(WORDS * 5000), "xx")])
    vocabulary = Vocabulary(PIECES)
    ((_, lattice),) = vocabulary.lattices(pa.array(WORDS))
    models = [
        fit_language_model(docs, vocabulary, iterations) for iterations in (0, 1, 3)
    ]
    first, second, third = (
        lattice.log_likelihoods(model.log_probabilities).sum() for model in models
    )
    assert first < second < third


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            i,
            generate_text(i, 20),
            "leak" if zlib.crc32(str(i).encode()) % 3 == 1 else "xx",
        )
        for i in range(30)
    ]
    predictions = document_languages(
        spark, write_corpus(tmp_path, documents=[*rows, (None, "word", None)])
    ).collect()
    assert {(row.lang_pred, type(row.held_out)) for row in predictions} == {
        ("xx", bool)
    }


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark):
    training_rows = [
        (1, generate_text(1, 300), "latin"),
        (2, "전시 관람 시간 " * 100, "hangul"),
        (3, None, "latin"),
        (4, "x", None),
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, training_rows)), Vocabulary(PIECES)
    )
    rows = [
        *edge_case_rows(),
        (1, "12 + 34 ́"),
        (2, generate_text(2, 2000) + " 전시 관람" * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = identify_language(docs, model)
    language_by_id = {row.doc_id: row.language for row in result.collect()}

    assert result.columns == docs.columns and result.count() == len(rows)
    assert {language_by_id[doc_id] for doc_id in (1, 901, 902, 903)} == {("und", 0.0)}
    assert [language_by_id[doc_id].lang for doc_id in (2, 906, 907)] == [
        "hangul",
        "latin",
        "latin",
    ]


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "abab", "zz"), (2, "abab", "aa")])
    prediction = (
        identify_language(docs, fit_language_model(docs, Vocabulary(PIECES)))
        .first()
        .language
    )
    assert prediction.lang == "aa" and math.isclose(prediction.score, 0.5)

    untrained_model = fit_language_model(docs.limit(0), Vocabulary(PIECES))
    assert identify_language(docs, untrained_model).first().language == ("und", 0.0)
    assert identify_language(docs.limit(0), untrained_model).collect() == []
