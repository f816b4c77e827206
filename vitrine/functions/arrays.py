"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, flatten, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `expr`, evaluating `expr` once regardless of how often `func` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each item and flatten the results, skipping null arrays."""
    return flatten(array_compact(transform(items, func)))
