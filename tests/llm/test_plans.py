"""Check the physical plans of every step of a report for properties that results on small data would not reveal."""

import re

import pytest

from tests.llm.corpora import generate_text, write_corpus
from vitrine.llm import queries
from vitrine.llm.corpus import read_benchmark, read_documents
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.personal_data import redact_personal_data
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.sources import scratch

BUILT_IN_ONLY_QUERIES = [
    "document_licenses",
    "secret_findings",
    "quality_verdicts",
    "personal_data_findings",
]
SINGLE_PASS_QUERIES = [
    *BUILT_IN_ONLY_QUERIES,
    "near_duplicate_groups",
    "benchmark_overlap",
    "document_tokens",
]


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_text_column_is_scanned_once_and_never_shuffled(
    spark, tmp_path, monkeypatch, capsys, distributed, name
):
    original_write = scratch._written

    def explain_and_write(df, path):
        df.explain("formatted")
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", explain_and_write)
    rows = [(1, generate_text(1, 60))]
    getattr(queries, name)(
        spark, write_corpus(tmp_path, documents=rows, benchmark=rows)
    ).explain("formatted")
    plans = capsys.readouterr().out

    assert (
        len(
            re.findall(
                r"^ReadSchema: struct<doc_id:bigint,text:string", plans, re.MULTILINE
            )
        )
        == 1
    )
    assert not re.search(r"\) Exchange\nInput .*\btext#", plans)
    assert not re.search("Cartesian|NestedLoop", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (
        name not in BUILT_IN_ONLY_QUERIES
    )


def test_dropping_or_redacting_few_rows_uses_broadcast_without_shuffle(
    spark, tmp_path, capsys, distributed
):
    # The email address is synthetic test data.
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, f"{generate_text(3, 60)} ada@example.org"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=rows[:1])
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    for cleaned in (
        drop_contaminated(docs, benchmark),
        drop_near_duplicates(docs),
        redact_personal_data(docs),
    ):
        cleaned.explain("formatted")
        plan = capsys.readouterr().out
        assert ") BroadcastExchange" in plan and ") Exchange" not in plan
