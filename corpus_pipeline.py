"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages accept empty
input, and all but the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vitrine.llm.batches import limit_arrow_batch_size
from vitrine.llm.corpus import read_benchmark, read_documents, read_labels
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.secrets import redact_secrets
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.llm.tokenization import build_token_table
from vitrine.llm.toxicity import drop_toxic, fit_severity_model
from vitrine.sources.scratch import Workspace


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a model trained on the labelled documents in `sf_dir`.

    Each row is scored on its text alone, with null treated as empty. If there are no labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs,
        fit_severity_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID (nulls last) in each SimHash group.

    Exact duplicates collapse to a single row. All texts without words are treated as duplicates of each other.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or the entire item if it is shorter.

    Each row is checked on its own text, even if its ID is null or duplicated. Null and empty texts are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in `text` and recompute `n_chars`. All rows are kept, and null text remains null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of verified SentencePiece token IDs per input row. Null or empty text yields no tokens."""
    return build_token_table(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only
    requires recomputing part of one stage. Each checkpoint is released once the next one is written.
    """
    workspace = Workspace(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.table(stage(spark, docs, sf_dir))
        workspace.keep_only(docs)
    return docs
