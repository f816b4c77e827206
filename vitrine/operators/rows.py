"""Helpers to reshape, union and deduplicate DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, posexplode_outer, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_missing_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty."""
    return df.filter(col(key) != "")


def unnest(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with a 1-based position.

    Using `posexplode_outer` prevents Spark from adding a size filter that would evaluate the array twice.
    """
    exploded = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.filter(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, order_by, max_by)
