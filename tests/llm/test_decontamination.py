import random

from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, to_sorted_tuples
from vitrine.llm import decontamination
from vitrine.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from vitrine.llm.queries import benchmark_overlap


def benchmark(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        benchmark_overlap(spark, sample_dir), "benchmark_overlap", sample_dir
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    suffix = " ".join(generate_text(906, 30_000).split()[-12:])
    items = [
        (2, generate_text(908, 15).upper()),
        (2, generate_text(908, 15)),
        (10, generate_text(908, 10).replace(" ", ", ")),
        (3, "word!"),
        (4, "Ünï 😀"),
        (5, "ünï 😀"),
        (6, suffix),
        (7, None),
        (8, "..."),
        (None, generate_text(910, 5)),
    ]
    data_dir = write_corpus(tmp_path, documents=edge_case_rows(), benchmark=items)
    assert_matches_reference_sql(
        benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
    )


def test_frequent_shingles_without_broadcast_match_reference_sql(
    spark, tmp_path, distributed, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_SHINGLES", 0)
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(7, 40)))) for i in range(80)]
    data_dir = write_corpus(tmp_path, documents=rows[8:], benchmark=rows[:8])
    assert_matches_reference_sql(
        benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
    )


def test_reports_maximal_hit_ranges_and_ignores_nine_word_overlaps(spark):
    item_words = generate_text(1, 14).split()
    rows = [
        (1, " ".join(["a", *item_words, "b", *item_words[2:12]])),
        (2, " ".join([*item_words[:9], "gap", *item_words[5:]])),
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, " ".join(item_words))])
    )
    assert to_sorted_tuples(result, "doc_id", "hits", "n_hit", "items") == [
        (1, ((1, 15), (16, 26)), 24, (7,)),
        (2, (), 0, ()),
    ]


def test_lower_containment_threshold_tolerates_word_substitutions(spark):
    item_words = generate_text(1, 10).split()

    def replace_words(*positions: int) -> str:
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(item_words)
        )

    rows = [
        (1, replace_words(0, 1)),
        (2, replace_words(4, 9)),
        (3, replace_words(1, 4, 7)),
        (4, " ".join(item_words[:9])),
    ]
    config = OverlapConfig(shingle_words=1, min_containment=0.8)
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, " ".join(item_words))]), config
    )
    assert to_sorted_tuples(result, "doc_id", "n_hit") == [
        (1, 10),
        (2, 10),
        (3, 0),
        (4, 0),
    ]


def test_drop_contaminated_filters_by_row_text_and_preserves_columns(spark):
    contaminated_text = generate_text(1, 12)
    clean_text = generate_text(2, 12)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, contaminated_text),
                (1, clean_text),
                (None, contaminated_text),
                (None, clean_text),
                (2, None),
            ],
        )
    )
    result = drop_contaminated(docs, benchmark(spark, [(7, contaminated_text)]))
    assert result.columns == docs.columns
    assert to_sorted_tuples(result, "doc_id", "text") == [
        (1, clean_text),
        (2, None),
        (None, clean_text),
    ]


def test_empty_inputs_produce_no_hits(spark):
    docs = documents(spark, [(1, "some words")])
    items = benchmark(spark, [(7, "some words")])
    assert to_sorted_tuples(
        find_contamination(docs, items.limit(0)), "doc_id", "n_words", "n_hit"
    ) == [(1, 2, 0)]
    assert find_contamination(docs.limit(0), items).collect() == []
