"""Training set preparation."""

from pyspark.sql import DataFrame

from vitrine.sources.scratch import checkpoint

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 8


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by a unique key so that seeded sampling is independent of the input file layout."""
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
