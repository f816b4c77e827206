"""Tests for toxicity scoring and filtering. All insults are made-up nonsense words."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df
from vitrine.llm.ordinal import (
    SparseRows,
    SparseTable,
    fit_cumulative_link,
    grade_probabilities,
)
from vitrine.llm.queries import toxicity_scores
from vitrine.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity_model,
    score_toxicity,
)

INSULTS_BY_GRADE = {
    0: [],
    1: ["grumbo"],
    2: ["snarx", "snarxes"],
    5: ["vexxor", "vexxing", "vexxed"],
}


def generate_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    insults = rng.choices(INSULTS_BY_GRADE[grade], k=3) if grade else []
    return " ".join([generate_text(seed, rng.randrange(40, 80)), *insults])


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    grades = [(i, [0, 0, 0, 1, 2, 5][i % 6]) for i in range(600)]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *((i, generate_graded_text(i, grade)) for i, grade in grades),
                *edge_case_rows(),
            ],
        )
    )
    return fit_severity_model(
        docs_df,
        labels(spark, [*grades, (5, 0), (None, 5), (901, 5), (908, None), (999, 9)]),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 4)) * (rng.random((6000, 4)) < 0.5)
    weights = np.array([3.0, -2.0, 0.0, 1.0])
    thresholds = np.array([-1.0, 0.5, 0.7, 2.5])
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=6000))
    fitted_params = fit_cumulative_link(
        SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape), grades, penalty=1.0
    )
    assert fitted_params[0] == pytest.approx(weights, abs=0.2)
    assert fitted_params[1] == pytest.approx(thresholds, abs=0.15)
    assert grade_probabilities(dense @ fitted_params[0], fitted_params[1]).mean(
        axis=0
    ) == pytest.approx(np.bincount(grades) / 6000, abs=0.01)


def test_distributed_fit_matches_local_fit_regardless_of_partitioning(
    spark, distributed
):
    rng = np.random.default_rng(1)
    dense = rng.random((300, 80)) * (rng.random((300, 80)) < 0.2)
    dense[7], dense[:, -1] = 0, 0
    grades = np.searchsorted([0.5, 2.0], 4 * dense[:, 0] + rng.logistic(size=300))
    local_matrix = SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape)
    keys = np.arange(-150, 150) << 40
    rows = zip(
        keys[local_matrix.rows].tolist(),
        local_matrix.columns.tolist(),
        local_matrix.values.tolist(),
    )
    entries_df = create_df(spark, "key bigint, column int, value double", rows)
    single_partition, multi_partition = (
        SparseTable(entries_df.repartition(n), keys, 80) for n in (1, 7)
    )

    row_weights = rng.uniform(-1, 1, 300)
    column_sums = multi_partition.transposed_times(row_weights)
    assert column_sums == pytest.approx(row_weights @ dense, abs=1e-9)
    assert np.array_equal(column_sums, single_partition.transposed_times(row_weights))
    assert all(
        map(
            np.array_equal,
            fit_cumulative_link(multi_partition, grades, 0.3),
            fit_cumulative_link(local_matrix, grades, 0.3),
        )
    )


def test_uninformative_features_are_not_collected_to_driver(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate = " ".join("".join(rng.choices("cjqyz", k=9)) for _ in range(400))
    texts = [f"{boilerplate} {'snarx' if i % 2 else 'plain'} {i}" for i in range(1000)]
    docs_df = documents(spark, enumerate(texts))
    collected_tables = []
    to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    fitted_model = fit_severity_model(
        docs_df, labels(spark, [(i, i % 2) for i in range(1000)])
    )
    assert 0 < sum(table.nbytes for table in collected_tables) < 1 << 20
    assert {row.doc_id for row in drop_toxic(docs_df, fitted_model).collect()} == set(
        range(0, 1000, 2)
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades = {i: list(INSULTS_BY_GRADE)[i % 4] for i in range(2000, 2200)}
    scored_df = score_toxicity(
        documents(
            spark, [(i, generate_graded_text(i, grade)) for i, grade in grades.items()]
        ),
        model,
    )
    results = [(row.toxicity, grades[row.doc_id]) for row in scored_df.collect()]
    assert np.mean([toxicity.grade == grade for toxicity, grade in results]) >= 0.97
    assert (
        np.mean([abs(toxicity.severity - grade) for toxicity, grade in results]) <= 0.2
    )


def test_classifies_held_out_sample_documents(spark, sample_dir, tmp_path):
    label_rows = read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    data_dir = write_corpus(
        tmp_path, documents=texts, labels=[row for row in label_rows if row[0] % 4]
    )
    flagged_ids = {
        row.doc_id for row in toxicity_scores(spark, data_dir).collect() if row.toxic
    }
    clean_flags, toxic_flags = (
        [
            row[0] in flagged_ids
            for row in label_rows
            if row[0] % 4 == 0 and row[2] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_flags) >= 0.8 and np.mean(clean_flags) <= 0.02


@pytest.mark.parametrize(("near_copies", "max_examples"), [(200, 20_000), (0, 301)])
def test_duplicate_toxic_texts_do_not_dominate_features_or_training_sample(
    spark, near_copies, max_examples
):
    rng = random.Random(0)
    toxic_text = " ".join(
        ["vexxor", *("".join(rng.choices("cjqyz", k=9)) for _ in range(400))]
    )
    examples = [
        (generate_graded_text(i, int(i % 30 == 0)), int(i % 30 == 0))
        for i in range(300)
    ]
    examples += [(toxic_text, 1)] * 3000 + [
        (f"{toxic_text} {generate_text(i, 2)}", 1) for i in range(near_copies)
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    labels_df = labels(spark, [(i, grade) for i, (_, grade) in enumerate(examples)])
    fitted_model = fit_severity_model(
        docs_df, labels_df, training=TrainingConfig(max_examples=max_examples)
    )

    unseen_df = documents(
        spark,
        [(i, generate_graded_text(i, i % 2)) for i in range(9000, 9200)]
        + [(9201, toxic_text)],
    )
    kept_ids = {row.doc_id for row in drop_toxic(unseen_df, fitted_model).collect()}
    assert kept_ids == set(range(9000, 9200, 2))


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = ["".join(letters) for letters in product("cjqxyzäöüßñ", repeat=3)]
    toxic_texts = [f"{insult} {n}" for insult in insults for n in range(3)]
    rows = list(enumerate([*toxic_texts, *map(str, range(len(toxic_texts)))]))
    fitted_model = fit_severity_model(
        documents(spark, rows),
        labels(spark, [(i, int(i < len(toxic_texts))) for i, _ in rows]),
    )
    filtered_df = drop_toxic(
        documents(spark, enumerate([*insults, "harmless"])), fitted_model
    )
    assert [row.text for row in filtered_df.collect()] == ["harmless"]


def test_drops_unseen_insult_variants_and_keeps_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows(), (1, f"{generate_text(1, 50)} “VEXXISH”,vexxy!")]
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == edge_case_rows()
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("grades", "expected"), [([], {0}), ([2, 2], {2}), ([1, 3], {1, 3})]
)
def test_sample_with_fewer_than_two_grades_yields_constant_model(
    spark, grades, expected
):
    docs_df = documents(spark, [(0, "some text"), (1, "other words")])
    constant_model = fit_severity_model(
        docs_df,
        labels(spark, enumerate(grades)),
        training=TrainingConfig(max_examples=1),
    )
    ((severity, grade),) = {
        row.toxicity for row in score_toxicity(docs_df, constant_model).collect()
    }
    assert severity == grade and grade in expected
