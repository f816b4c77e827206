"""Top-k selection and row numbering, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from vitrine.sources.scratch import checkpoint


def top_k_rows(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top k rows with a 1-based `position`. Each task emits only its local top k."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top k rows of each group with a 1-based `position`.

    Spark also applies the limit before the shuffle, so each task shuffles at most k rows for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index following the total order given by `order_by`.

    Each range partition numbers its rows locally; only one offset per partition is broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_size"), F.min(index_col).alias("_first")
    )
    rows_before = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets = partition_stats.select(
        "_range", (rows_before - col("_first")).alias("_offset")
    )
    indexed = sorted_df.join(broadcast(offsets), "_range").withColumn(
        index_col, col(index_col) + col("_offset")
    )
    return indexed.select(*df.columns, index_col)
