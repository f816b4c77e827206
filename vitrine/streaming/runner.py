"""Helpers for streaming from a landing directory and replaying a static table through one."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from vitrine.schemas import Table
from vitrine.session import is_local_master, setting
from vitrine.sources.scratch import new_scratch_path
from vitrine.sources.store import Store, Write

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, landing_dir: str, table: Table, **options: object
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return spark.readStream.schema(table.schema).options(**options).parquet(landing_dir)


def checkpoint_path(store: Store, job_name: str) -> str:
    """Return the checkpoint location for a job's offsets and state, stored alongside its tables."""
    return f"{store.root}/_streams/{job_name}"


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, capped at one per core in local mode.

    State partitions are never coalesced, and each writes files in every micro-batch.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    sc = spark.sparkContext
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local_master(sc.master)
        else shuffle_partitions
    )


def run_available_now(writer: DataStreamWriter, store: Store, job_name: str) -> None:
    """Resume a job from its checkpoint, process all available data and stop."""
    with setting(
        store.spark,
        _SHUFFLE_PARTITIONS_KEY,
        str(_get_state_partition_count(store.spark)),
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path(store, job_name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_each_batch(
    stream: DataFrame,
    store: Store,
    job_name: str,
    build_writes: Callable[[DataFrame], list[Write]],
) -> None:
    """Run a job with table-backed state on all available data, committing each micro-batch exactly once."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(job_name, -1):
            store.commit(build_writes(batch_df), progress={job_name: batch_id})

    run_available_now(stream.writeStream.foreachBatch(commit_batch), store, job_name)


def replay(
    df: DataFrame, order_key: Column, run_job: Callable[[str], None], num_batches: int
) -> None:
    """Write rows to a landing directory in roughly equal batches, calling `run_job` on it after each.

    Batches are ordered by the integer column `order_key`.
    """
    landing_dir = new_scratch_path(df.sparkSession, "landing")
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_key, quantiles, 1000)).first()[0] or []
    )[:-1]
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch_df = df if lower_bound is None else df.filter(order_key > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(order_key <= upper_bound)
        )
        batch_df.write.mode("append").parquet(landing_dir)
        run_job(landing_dir)
