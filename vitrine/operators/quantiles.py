"""Exact per-group quantiles of an int column, without shuffling a whole group to one task.

Values are counted and bucketed into blocks by their upper 16 bits. Cumulative block counts locate each
quantile, and only blocks containing one are searched, so no window partition exceeds 65,536 rows. Nulls
are ignored, and groups with no non-null values are omitted.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, shiftright, when

from vitrine.operators.joins import null_safe_join

_BLOCK_BITS = 16


def _covers_percentile(percents: Iterable[int]) -> Column:
    """Check whether the rank range from `_before` to `_before + _count`, inclusive, contains any of the percentiles."""
    lower = col("_before") * 100
    upper = (col("_before") + col("_count")) * 100
    return reduce(
        or_, ((col("_total") * percent).between(lower, upper) for percent in percents)
    )


def _values_at_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Iterable[int]
) -> DataFrame:
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    counts = counts.withColumn("_block", shiftright(value_col, _BLOCK_BITS))
    total = F.sum("_count")
    has_percentile = _covers_percentile(percents)

    window = Window.partitionBy(*keys)
    blocks = (
        counts.groupBy(*keys, "_block")
        .agg(total.alias("_count"))
        .withColumns(
            {
                "_total": total.over(window),
                "_before": total.over(window.orderBy("_block")) - col("_count"),
            }
        )
        .filter(has_percentile)
    )
    offset_in_block = total.over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    ) - col("_count")
    candidates = null_safe_join(
        counts, blocks.drop("_count"), [*keys, "_block"], "inner"
    )
    return candidates.withColumn("_before", col("_before") + offset_in_block).filter(
        has_percentile
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group, averaging the two middle values when the count is even."""
    return (
        _values_at_percentiles(df, keys, value_col, [50])
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null count as `<value_col>_count` and one nearest-rank percentile per name in `percents`."""
    aggs = (
        F.min(when(_covers_percentile([percent]), col(value_col))).alias(name)
        for name, percent in percents.items()
    )
    candidates = _values_at_percentiles(df, keys, value_col, percents.values())
    return candidates.groupBy(*keys).agg(
        F.max("_total").alias(f"{value_col}_count"), *aggs
    )
