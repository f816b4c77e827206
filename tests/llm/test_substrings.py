import random
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows
from vitrine.llm import packets
from vitrine.llm.queries import repeated_passages
from vitrine.llm.substrings import remove_repeats
from vitrine.session import setting


def reference_kept_words(rows: list[tuple], ngram_size: int) -> list[tuple]:
    tokenized = [(doc_id, text.split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized):
        for start in range(len(words) - ngram_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), doc_id
            )

    def get_kept_words(doc_id: int, words: list[str]) -> list[str]:
        starts = [
            i
            for i in range(len(words) - ngram_size + 1)
            if first_doc_by_ngram[tuple(words[i : i + ngram_size])] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        return [word for i, word in enumerate(words) if i not in removed_positions]

    return [(doc_id, get_kept_words(doc_id, words)) for doc_id, words in tokenized]


def assert_matches_brute_force(spark, rows: list[tuple], ngram_size: int) -> None:
    cleaned_rows = remove_repeats(
        documents(spark, rows), ngram_size, bucket_bytes=1000
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.repeats.kept_text.split()) for row in cleaned_rows],
        reference_kept_words(rows, ngram_size),
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        repeated_passages(spark, sample_dir), "repeated_passages", sample_dir
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (950, generate_text(906, 30_000).replace(" ", " \n")),
        (951, generate_text(911, 60)),
        (952, generate_text(910, 20)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_matches_reference_sql(
        repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )


def test_finds_repeats_at_any_offset_and_ignores_short_matches(spark):
    rows = []
    for offset in range(15):
        source_words = generate_text(offset, 40).split()
        rows.append((offset, " ".join(source_words)))
        rows.append(
            (
                100 + offset,
                " ".join(["new", *source_words[offset : offset + 13], "end"]),
            )
        )
        rows.append((200 + offset, " ".join(source_words[offset + 1 : offset + 13])))
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize(
    ("size", "alphabet"), [(13, "ab"), (6, "abcd"), (1, "abcdefghijklmnopqrstuvwxyz")]
)
def test_small_vocabulary_texts_match_brute_force(spark, distributed, size, alphabet):
    rng = random.Random(size)
    doc_ids = rng.sample(range(-500, 500), 120)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(70))))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(spark, rows, size)


def test_common_passage_is_kept_only_in_earliest_document(spark):
    rows = [
        (
            i * 37 % 601,
            f"{generate_text(i, i % 9)} {generate_text(-1, 13)} {generate_text(1000 + i, 5)}",
        )
        for i in range(2, 600)
    ]
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize(
    "direct_buckets", [1000, 3], ids=["one shuffle", "two shuffles"]
)
def test_small_batches_and_incremental_bucket_processing_match_brute_force(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(packets, "MAX_UNSETTLED", 20)
    rng = random.Random(2)
    rows = [
        (i * 37 % 101, " ".join([*rng.choices("ab", k=i % 40), generate_text(-1, 14)]))
        for i in range(100)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_matches_brute_force(spark, rows, 13)


def test_sample_matches_reference_sql_with_two_stage_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", 3)
    monkeypatch.setattr(
        "vitrine.llm.queries.remove_repeats",
        partial(remove_repeats, bucket_bytes=50_000),
    )
    assert_matches_reference_sql(
        repeated_passages(spark, sample_dir), "repeated_passages", sample_dir
    )


def test_packets_stay_full_with_millions_of_buckets():
    n_buckets, n_entries = 25_000_000, 600_000
    entries = pd.DataFrame({"doc": np.arange(n_entries), "version": 0, "key": 0})
    buckets = np.random.default_rng(1).integers(n_buckets, size=n_entries)
    router = packets.BucketRouter({"key": "bigint"}, n_buckets)
    packets_a, packets_b = (
        pa.Table.from_batches(router.packets(entries, buckets, sender))
        for sender in (1, -2)
    )
    assert len(packets_a) <= n_entries / 100
    assert set(packets_a["bucket"].to_pylist()).isdisjoint(
        packets_b["bucket"].to_pylist()
    )
    doc_ids, target_buckets = (
        packets_a[name].combine_chunks().flatten().to_numpy()
        for name in ("doc", "target")
    )
    assert np.array_equal(target_buckets[np.argsort(doc_ids)], buckets)


def test_repeat_spans_are_maximal_and_kept_text_preserves_whitespace(spark):
    first_passage = generate_text(1, 20)
    second_passage = generate_text(2, 14)
    rows = [
        (1, first_passage),
        (2, second_passage),
        (3, f" Title\n\n{first_passage} {second_passage}\nend\t.\n{second_passage}"),
        (4, f"{generate_text(3, 13)} " * 2),
    ]
    repeats_by_doc = {
        row.doc_id: row.repeats
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert repeats_by_doc[3] == (51, [(1, 35), (37, 51)], " Title\n\nend\t.\n")
    assert repeats_by_doc[4].kept_text == rows[3][1]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 13)), (2, generate_text(1, 13))])
    )
    cleaned_df = remove_repeats(docs_df)
    assert sorted(cleaned_df.columns) == sorted(docs_df.columns)
    assert {(row.doc, row.repeats.kept_text) for row in cleaned_df.collect()} == {
        ("extra", generate_text(1, 13)),
        ("extra", ""),
    }
    assert remove_repeats(docs_df.limit(0)).collect() == []
