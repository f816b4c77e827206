"""Key-based merge and upsert operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from vitrine.operators.joins import broadcast_if_small, null_safe_join


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with matching rows replaced and new keys inserted. Nulls overwrite existing values.

    `changes` must have one row per key, and key comparison is null-safe. When few keys change, they are
    broadcast to avoid shuffling the target.
    """
    unchanged = null_safe_join(
        target, broadcast_if_small(changes.select(*keys)), keys, "left_anti"
    )
    return unchanged.unionByName(changes.select(target.columns))


def preserve_existing_values(
    changes: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """For keys already in `target`, overwrite `columns` in `changes` with the existing values, including nulls.

    The key must be non-null and unique in the target. This allows a regular equi-join, so changes
    already grouped by the key are not shuffled again.
    """
    existing = col("_stored")
    joined = changes.join(
        target.select(key, struct(*columns).alias("_stored")), key, "left"
    )
    preserved_cols = {
        name: when(existing.isNull(), col(name)).otherwise(existing[name])
        for name in columns
    }
    return joined.withColumns(preserved_cols).drop("_stored")
