"""Cumulative-link regression (McCullagh, 1980) with an L1 penalty, on a sparse matrix of any width.

All grades share one weight vector: P(grade > k) = sigmoid(x . weights - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, rint

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-4
_INITIAL_ACTIVE_SET_SIZE = 64

# Fixed-point resolution. Spark sums products as integer multiples of this, so results are order-independent.
_SUM_UNIT = 2.0**-36


class SparseRows(NamedTuple):
    """A local sparse matrix in coordinate (COO) format: `values[i]` is at (`rows[i]`, `columns[i]`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by `column_mask`."""
        cells = np.flatnonzero(column_mask[self.columns])
        new_indices = np.cumsum(column_mask) - 1
        shape = (self.shape[0], np.count_nonzero(column_mask))
        return SparseRows(
            self.rows[cells],
            new_indices[self.columns[cells]],
            self.values[cells],
            shape,
        )


class SparseTable(NamedTuple):
    """A distributed sparse matrix with (`key`, `column`, `value`) `cells` and rows indexed by the sorted `keys`."""

    cells: DataFrame
    keys: np.ndarray
    n_columns: int

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.keys), self.n_columns

    def _joined(self, join_key: str, **vectors: np.ndarray) -> DataFrame:
        return self.cells.join(
            broadcast(self.cells.sparkSession.createDataFrame(pa.table(vectors))),
            join_key,
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        scaled_product = rint(col("value") * col("factor") / _SUM_UNIT).cast("long")
        sums_df = (
            self._joined("key", key=self.keys, factor=vector)
            .groupBy("column")
            .agg(F.sum(scaled_product))
        )
        columns, sums = (field.to_numpy() for field in sums_df.toArrow().columns)
        return np.bincount(columns, sums * _SUM_UNIT, self.n_columns)

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Collect only the columns selected by `column_mask` into a local matrix on the driver."""
        indices = np.flatnonzero(column_mask)
        selected_df = self._joined(
            "column", column=indices, place=np.arange(len(indices))
        ).select("key", "place", "value")
        sorted_cells = selected_df.toArrow().sort_by(
            [("key", "ascending"), ("place", "ascending")]
        )
        keys, new_indices, values = (field.to_numpy() for field in sorted_cells.columns)
        return SparseRows(
            np.searchsorted(self.keys, keys),
            new_indices,
            values,
            (len(self.keys), len(indices)),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return -np.diff(
        _sigmoid(scores[:, None] - thresholds), axis=1, prepend=1.0, append=0.0
    )


def _compute_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert `spacing` to thresholds. The first is unconstrained, and softplus gaps keep the rest in order."""
    return np.cumsum([spacing[0], *np.logaddexp(0, spacing[1:])])


def _compute_gradient(
    features: SparseRows | SparseTable,
    grades: np.ndarray,
    scores: np.ndarray,
    spacing: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient at `scores` with respect to the weights, then the spacing."""
    bounds = np.array([-np.inf, *_compute_thresholds(spacing), np.inf])
    p_at_least = _sigmoid(scores - bounds[grades])
    p_above = _sigmoid(scores - bounds[grades + 1])
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
    grad_lower = np.bincount(grades, 1 - p_at_least + gap_term, len(bounds))
    grad_upper = np.bincount(grades + 1, -p_above - gap_term, len(bounds))
    grad_spacing = np.cumsum((grad_lower + grad_upper)[-2:0:-1])[::-1] * [
        1,
        *_sigmoid(spacing[1:]),
    ]
    return np.concatenate(
        [features.transposed_times(p_at_least + p_above - 1), grad_spacing]
    )


def _run_proximal_descent(
    features: SparseRows,
    grades: np.ndarray,
    penalty: np.ndarray,
    weights: np.ndarray,
    spacing: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights and spacing by accelerated proximal gradient descent (Beck and Teboulle, 2009).

    Each parameter's step size comes from a bound on its curvature, so there is no learning rate to tune.
    """
    n_weights = len(weights)
    n_thresholds = len(spacing)
    row_sums = features.times(np.ones(n_weights)) + n_thresholds
    step_sizes = 2 / np.concatenate(
        [
            features.transposed_times(row_sums) + 1e-9,
            np.full(n_thresholds, row_sums.sum()),
        ]
    )
    shrinkage = step_sizes * np.concatenate([penalty, np.zeros(n_thresholds)])

    current = lookahead = np.concatenate([weights, spacing])
    for iteration in range(_MAX_ITERATIONS):
        updated = lookahead - step_sizes * _compute_gradient(
            features,
            grades,
            features.times(lookahead[:n_weights]),
            lookahead[n_weights:],
        )
        previous = current
        current = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0.0)
        if np.abs(current - previous).max() < _TOLERANCE:
            break
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return current[:n_weights], current[n_weights:]


def fit_cumulative_link(
    features: SparseRows | SparseTable, grades: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Features must be non-negative and grades numbered consecutively from 0.

    Most weights are zero, so the solver grows an active set of columns, adding the largest gradients relative to
    their penalty first. It stops when no inactive gradient exceeds its penalty, the KKT condition for a zero weight.
    `penalty` is either a scalar or one value per column.
    """
    weights = np.zeros(features.shape[1])
    spacing = np.zeros(grades.max(initial=0))
    if len(spacing) == 0:
        return weights, spacing
    is_active = np.zeros(len(weights), bool)
    penalty = np.broadcast_to(penalty, weights.shape)
    while True:
        active = features.only(is_active)
        weights[is_active], spacing = _run_proximal_descent(
            active, grades, penalty[is_active], weights[is_active], spacing
        )
        abs_grad = np.abs(
            _compute_gradient(
                features, grades, active.times(weights[is_active]), spacing
            )[: len(weights)]
        )
        violators = np.flatnonzero(~is_active & (abs_grad > penalty))
        if len(violators) == 0:
            return weights, _compute_thresholds(spacing)
        ranked_violators = violators[
            np.argsort(penalty[violators] / abs_grad[violators], kind="stable")
        ]
        is_active[
            ranked_violators[: max(_INITIAL_ACTIVE_SET_SIZE, np.count_nonzero(weights))]
        ] = True
