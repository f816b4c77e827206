"""Score toxicity as expected severity, using ordinal regression on sparse word features.

A text's terms are its words and their prefixes, so the model also recognizes word forms that are absent from
the training data. Spark counts the terms in the labeled sample, stores the sparse feature matrix and
aggregates the gradient for each term. Only the columns selected by that gradient are collected for
optimization on the driver. Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, inline, mode, when, xxhash64

from vitrine.llm.batches import chunks, tokenize_words, map_texts
from vitrine.llm.corpus import text_or_empty
from vitrine.llm.ordinal import (
    SparseRows,
    SparseTable,
    fit_cumulative_link,
    grade_probabilities,
)
from vitrine.sources.scratch import Workspace

MAX_SEVERITY = 0.5
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Terms that occur in fewer toxic documents would only let the model overfit to label noise.
_MIN_FLAGGED_DOCS = 3

# Term rates are occurrences per `_RATE_WORDS` words. Padding keeps one word from dominating a very short text's score.
_RATE_WORDS = 300
_PADDING_WORDS = 100

# Feature extraction uses about 17x the chunk size in memory.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and regularization settings for the severity model.

    Training uses at most `max_examples` distinct labeled texts, sampled by a hash of each text's smallest id.

    Every term that occurs in enough toxic texts is a candidate feature, and the L1 `penalty` selects among
    them. Spurious correlation with label noise grows with the square root of the number of non-toxic texts
    containing a term, so each term's penalty is scaled accordingly.
    """

    max_examples: int = 20_000
    penalty: float = 0.1


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield arrays aligned with `words`: each word with a "." suffix, then its stems (null if it is too short)."""
    yield pc.binary_join_element_wise(words, "", ".")
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Compute log(1 + rate) for each vocabulary term, ordered by text.

    This is approximately linear for rare terms, so longer texts get no extra weight.
    """
    words = tokenize_words(texts)
    flat_indices = []
    term_indices = (
        pc.index_in(pa.concat_arrays(list(_extract_terms(words.distinct))), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    for indices_by_word in np.split(term_indices, 1 + len(STEM_LENGTHS)):
        columns = indices_by_word[words.codes]
        in_vocabulary = np.flatnonzero(columns >= 0)
        flat_indices.append(
            words.rows[in_vocabulary] * len(vocabulary) + columns[in_vocabulary]
        )
    flat_indices, term_counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    rates = _RATE_WORDS * term_counts / (np.bincount(words.rows)[rows] + _PADDING_WORDS)
    return SparseRows(rows, columns, np.log1p(rates), (len(texts), len(vocabulary)))


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per term, shared by all `grades`, and thresholds between adjacent grades."""

    vocabulary: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probabilities = grade_probabilities(
            _extract_features(texts, self.vocabulary).times(self.weights),
            self.thresholds,
        )
        fields = [
            probabilities @ self.grades,
            self.grades[probabilities.argmax(axis=1)],
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade"])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col(grade_col).cast("int").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .where("text != ''")
        .withColumn("hash", xxhash64("text"))
    )
    modal_grade = (-mode(-col("grade"), deterministic=True)).alias("grade")
    labeled_docs = texts.select("doc_id", "hash").join(max_grades, "doc_id").distinct()
    deduplicated = labeled_docs.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), modal_grade, count("*").alias("copies")
    )
    sampled = broadcast(
        deduplicated.orderBy(xxhash64("doc_id"), "doc_id", "hash").limit(max_examples)
    )
    return (
        texts.join(sampled, ["doc_id", "hash"])
        .groupBy("hash", "grade", "copies")
        .agg(F.min("text").alias("text"))
    )


def _build_vocabulary(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return terms found in enough documents above the lowest grade, and their document frequency in that grade."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                words, flagged = (
                    tokenize_words(batch["text"][chunk]),
                    batch["flagged"][chunk].to_numpy(),
                )
                for terms in _extract_terms(words.distinct):
                    terms = pc.dictionary_encode(terms, null_encoding="encode")
                    n_terms = len(terms.dictionary)
                    rows, codes = np.divmod(
                        pd.unique(
                            words.rows * n_terms + terms.indices.to_numpy()[words.codes]
                        ),
                        n_terms,
                    )
                    doc_counts = [
                        np.bincount(codes, weights[rows], n_terms).astype(np.int64)
                        for weights in (flagged == 0, flagged)
                    ]
                    yield pa.record_batch(
                        [terms.dictionary, *doc_counts], ["term", "harmless", "flagged"]
                    )

    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return pa.array([], pa.string()), np.zeros(0)
    texts = sample.select(
        "text",
        when(col("grade") > min(grade_counts), col("copies"))
        .otherwise(0)
        .alias("flagged"),
    )
    partial_counts = (
        texts.mapInArrow(count_terms, "term string, harmless bigint, flagged bigint")
        .dropna()
        .groupBy("term")
    )
    total_counts = partial_counts.agg(
        F.sum("flagged").alias("flagged"), F.sum("harmless").alias("harmless")
    )
    frequent_terms = (
        total_counts.where(col("flagged") >= _MIN_FLAGGED_DOCS)
        .toArrow()
        .sort_by("term")
    )
    return (
        frequent_terms["term"].combine_chunks(),
        frequent_terms["harmless"].to_numpy(),
    )


def _build_design_matrix(
    workspace: Workspace, sample: DataFrame, vocabulary: pa.Array
) -> tuple[SparseTable, np.ndarray]:
    """Materialize the sample's feature matrix in `workspace` and return it with the grades, ordered by text hash."""

    def extract_entries(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, vocabulary)
        fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(features.rows, np.arange(len(texts) + 1)), entries
        )

    entries = map_texts(
        col("text"),
        extract_entries,
        "array<struct<column: int, value: float>>",
        _CHUNK_BYTES,
    )
    cells = workspace.table(sample.select(col("hash").alias("key"), inline(entries)))
    labels = sample.select("hash", "grade").toArrow().sort_by("hash")
    return (
        SparseTable(cells, labels["hash"].to_numpy(), len(vocabulary)),
        labels["grade"].to_numpy(),
    )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a severity model on `labels`, which has `doc_id` and the integer column `grade_col` (higher is worse).

    Labels with a null id, a null grade or no text are ignored. If an id has several labels, the highest grade
    applies to each of its texts. Duplicate texts count once, with their most frequent grade (the higher on a
    tie). If the data has only one grade, the model always predicts it; if it has none, the model predicts 0.
    """
    workspace = Workspace(docs.sparkSession)
    sample = workspace.table(
        _sample_training_examples(docs, labels, grade_col, training.max_examples)
    )
    vocabulary, non_toxic_counts = _build_vocabulary(sample)
    features, observed_grades = _build_design_matrix(workspace, sample, vocabulary)
    workspace.keep_only(features.cells)

    grades, ranks = np.unique(observed_grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        features, ranks, training.penalty * np.sqrt(1 + non_toxic_counts)
    )
    workspace.keep_only()
    nonzero_indices = np.flatnonzero(weights)
    return SeverityModel(
        vocabulary.take(nonzero_indices),
        weights[nonzero_indices],
        grades if len(grades) else np.int32([0]),
        thresholds,
    )


def _predict_toxicity(model: SeverityModel) -> Column:
    return map_texts(
        text_or_empty(),
        model.predict,
        "struct<severity: double, grade: int>",
        _CHUNK_BYTES,
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add a `toxicity` struct of the expected `severity` and the most likely `grade` (the lower on a tie).

    Texts are scored independently and without truncation, so null ids and duplicate rows need no special
    handling. Empty input returns no rows. A null or empty text scores the same as one with no vocabulary
    terms. Other columns are preserved; an existing `toxicity` column is replaced.
    """
    return docs.withColumn("toxicity", _predict_toxicity(model))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_severity: float = MAX_SEVERITY
) -> DataFrame:
    """Keep rows whose expected severity is at most `max_severity`, preserving all columns."""
    return docs.where(_predict_toxicity(model)["severity"] <= max_severity)
