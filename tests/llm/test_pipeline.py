import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, rpad
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from vitrine.llm.corpus import read_documents
from vitrine.llm.piece_model import read_model_file

CLEAN_DOCS = [(i, generate_text(i, 80)) for i in range(60)]
# The toxic term and the password are synthetic test data.
TOXIC_DOCS = [(i, f"{generate_text(i, 80)} snarx snarx snarx") for i in range(100, 130)]
SECRET_DOC = (203, f"{generate_text(203, 30)} password=hunter22 end")
BENCHMARK_ITEM = generate_text(-300, 25)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    dirty_docs = [
        (200, CLEAN_DOCS[0][1]),
        (201, CLEAN_DOCS[1][1].upper()),
        (202, f"{generate_text(202, 50)} {BENCHMARK_ITEM}"),
        SECRET_DOC,
    ]
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:50]] + [
        (doc_id, 1, 1) for doc_id, _ in TOXIC_DOCS[:20]
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        data_dir,
        documents=CLEAN_DOCS + TOXIC_DOCS + dirty_docs,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    decode = SentencePieceProcessor(model_proto=read_model_file()).decode
    texts = {
        row.doc_id: decode(row.token_ids)
        for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert texts == dict(CLEAN_DOCS) | {203: f"{generate_text(203, 30)} [REDACTED] end"}


def test_mask_secrets_updates_n_chars(spark, corpus_dir):
    redacted = corpus_pipeline.mask_secrets(
        spark, read_documents(spark, corpus_dir), corpus_dir
    )
    assert all(row.n_chars == len(row.text) for row in redacted.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, corpus_dir, tmp_path, name, stage
):
    docs = with_conflicting_columns(
        read_documents(spark, write_corpus(tmp_path, documents=edge_case_rows()))
    )
    result = stage(spark, docs, corpus_dir)
    # Deduplication drops five rows: three of the four texts without words and two of the three identical texts.
    assert len(result.collect()) == len(edge_case_rows()) - (
        5 if stage is corpus_pipeline.deduplicate else 0
    )
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "stage",
    ["toxicity", "simhash_near_dedup", "benchmark_decontamination", "sentencepiece"],
)
def test_python_udf_stages_limit_arrow_batch_size(spark, corpus_dir, stage):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[stage](
        session, read_documents(session, corpus_dir), corpus_dir
    )
    texts = session.range(3000, numPartitions=1).select(
        rpad(col("id").cast("string"), 8000, " word").alias("text")
    )
    batch_sizes = [size for (size,) in texts.select(batch_bytes("text")).collect()]
    assert len(batch_sizes) == 3000 and max(batch_sizes) <= 4 << 20
