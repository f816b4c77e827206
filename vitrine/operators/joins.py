"""Skew, null-safe, broadcast and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from vitrine.operators.rows import union_by_name
from vitrine.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SLICE = 50_000


def fits_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether `df` is within the row and byte limits. Row size is estimated by casting to a string."""
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = (
        df.select(row_bytes.alias("size")).agg(count("*"), F.sum("size")).first()
    )
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is within the limits; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold, so a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `left` to a `right` with few rows per key, salting the hot keys.

    Hot keys, including null, are detected in an initial pass over the join keys, or from the `count` column
    of `counts` if provided. Their left rows are salted with a hash of `spread_by`, and only their right rows
    are replicated, once per salt value. The result matches a regular inner, left, semi or anti join.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    count_source, row_count = (
        (left, count("*")) if counts is None else (counts, F.sum("count"))
    )
    salt_counts = count_source.groupBy(key_hash).agg(
        ceil(row_count / rows_per_slice).alias("_slices")
    )
    skewed_keys = checkpoint(salt_counts.filter("_slices > 1"))
    if skewed_keys.isEmpty():
        return left.join(right, list(keys), how)

    salt_lookup = broadcast_if_small(skewed_keys)
    left, right = (
        side.select("*", key_hash).join(salt_lookup, "_key_hash", "left")
        for side in (left, right)
    )
    num_salts = coalesce("_slices", lit(1))
    salted = left.withColumn("_slice", pmod(xxhash64(*spread_by), num_salts)).drop(
        *salt_lookup.columns
    )
    replicated = right.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    ).drop(*salt_lookup.columns)
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def broadcast_or_skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Broadcast `right` if it is small, to avoid counting or shuffling `left`; otherwise use `skew_join`."""
    if fits_broadcast(right, max_rows):
        return left.join(broadcast(right), list(keys), how)
    return skew_join(left, right, keys, how, spread_by, counts=counts)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def as_of_join(
    df: DataFrame, updates: DataFrame, key: str, date_col: str, matched_date_col: str
) -> DataFrame:
    """Join each row to the latest update for its key on or before its date.

    Both sides must have at most one row per key and date. They are unioned and matched in a single window
    pass, with partition size bounded by the date range, which avoids a range join.
    """
    value_cols = [name for name in updates.columns if name not in (key, date_col)]
    update = struct(col(date_col).alias(matched_date_col), *value_cols).alias("_update")
    timeline = union_by_name([df, updates.select(key, date_col, update)])
    is_input_row = col("_update").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_input_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_known", last("_update", ignorenulls=True).over(window)
    )
    return forward_filled.filter(is_input_row).select(*df.columns, "_known.*")
