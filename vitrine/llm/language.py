"""Language identification with one subword unigram model per language.

All languages share the fixed vocabulary of a public tokenizer. A text's likelihood is marginalized over all
segmentations of its words into pieces, and the piece probabilities are fitted to that likelihood by
expectation-maximization (EM), as in Kudo, "Subword Regularization" (2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from vitrine.llm.batches import chunks, tokenize_words, map_texts
from vitrine.llm.corpus import text_or_empty
from vitrine.llm.lattice import Vocabulary
from vitrine.llm.piece_model import NORMAL, parse_model, read_model_file
from vitrine.sources.scratch import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Total pseudo-count used to smooth each language toward the pooled piece distribution.
_PRIOR_PIECES = 200.0
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `log_probabilities` has shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    vocabulary: Vocabulary
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            log_joint = self._log_likelihoods(texts)[has_letter] + self.log_priors
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = tokenize_words(texts)
        word_scores = np.empty((len(self.languages), len(words.distinct)), np.float32)
        for block, lattice in self.vocabulary.lattices(words.distinct):
            word_scores[:, block] = lattice.log_likelihoods(self.log_probabilities).T
        return np.column_stack(
            [
                np.bincount(words.rows, scores[words.codes], len(texts))
                for scores in word_scores
            ]
        )


def public_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the pieces of a SentencePiece model that can occur in lowercase words, ignoring their scores."""
    pieces = parse_model(read_model_file(model_path)).pieces
    return Vocabulary(
        [
            text
            for text, _, kind in pieces
            if kind == NORMAL and text == text.lower() and " " not in text
        ]
    )


def _count_words_by_language(examples: DataFrame) -> DataFrame:
    """Count word occurrences per language. Tasks pre-aggregate before the shuffle to avoid hot keys."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                words = tokenize_words(batch["text"][chunk])
                occurrences = pa.table(
                    {
                        "language": batch["language"][chunk].take(words.rows),
                        "code": words.codes,
                    }
                )
                counts = occurrences.group_by(
                    ["language", "code"], use_threads=False
                ).aggregate([([], "count_all")])
                columns = [
                    counts["language"],
                    words.distinct.take(counts["code"]),
                    counts["count_all"],
                ]
                yield from pa.table(columns, ["language", "word", "uses"]).to_batches()

    partial_counts = examples.mapInArrow(
        count_words, "language int, word string, uses bigint"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts per language over all word segmentations (the E-step)."""
    n_languages = log_probabilities.shape[1]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probabilities.size)
        for batch in batches:
            for block, lattice in vocabulary.lattices(batch["word"]):
                language_ids, counts = (
                    batch[name][block].to_numpy()[lattice.words]
                    for name in ("language", "uses")
                )
                flat_indices = lattice.pieces * n_languages + language_ids
                np.add.at(
                    totals,
                    flat_indices,
                    counts
                    * lattice.edge_posteriors(log_probabilities.take(flat_indices)),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    aggregated = (
        word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
    )
    flat_indices, counts = (
        column.to_numpy() for column in aggregated.toArrow().columns
    )
    return np.bincount(flat_indices, counts, log_probabilities.size).reshape(
        log_probabilities.shape
    )


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicate rows.

    Texts are read once to build word counts. Only the piece-by-language matrix is collected to the driver.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    log_probabilities = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size), np.float32
    )

    if languages:
        workspace = Workspace(docs.sparkSession)
        language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
        word_counts = workspace.table(
            _count_words_by_language(
                labelled.select(language_id.alias("language"), "text")
            )
        )
        for _ in range(iterations):
            counts = _compute_expected_counts(
                word_counts, vocabulary, log_probabilities
            )
            pooled = counts.sum(axis=1, keepdims=True) + 1
            smoothed = counts + _PRIOR_PIECES * pooled / pooled.sum()
            log_probabilities = np.log(smoothed / smoothed.sum(axis=0)).astype(
                np.float32
            )
        workspace.keep_only()
    priors = [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    return LanguageModel(languages, np.log(priors), vocabulary, log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct with the most likely `lang` and its posterior probability `score`.

    Prediction uses only `text`, without truncation. The result is `und` with score 0 if the text is null or has
    no letters, or if the model had no training examples. Ties are broken alphabetically. Rows are scored
    independently, so null ids and duplicates need no special handling, and empty input gives empty output.
    Other columns are preserved; an existing `language` column is overwritten.
    """
    prediction = map_texts(
        text_or_empty(),
        model.predict,
        "struct<lang: string, score: double>",
        _CHUNK_BYTES,
    )
    return docs.withColumn("language", prediction)
