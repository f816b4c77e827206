from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, raise_error

from tests.support import create_df, to_sorted_tuples
from vitrine.schemas import DATE, DAY, INT, LISTINGS, MONTH, STATS, Table
from vitrine.sources import scratch
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import read_table

MONDAY = date(2026, 6, 15)
TUESDAY = date(2026, 6, 16)
UNPARTITIONED_TABLE = Table("whole", {"value": INT})
PARTITIONED_TABLE = Table("daily", {DAY: DATE, "value": INT}, partition=DAY)


def values(spark, *numbers):
    return create_df(spark, "value int", [(number,) for number in numbers])


def days(spark, *rows):
    return create_df(spark, f"{DAY} date, value int", rows)


def create_failing_df(spark):
    return spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("value")
    )


def test_commits_are_visible_after_reopening(spark, store):
    assert store.read(UNPARTITIONED_TABLE).count() == 0
    store.commit([Write(UNPARTITIONED_TABLE, values(spark, 1))])
    store.commit([Write(UNPARTITIONED_TABLE, values(spark, 2))])
    store.commit([Write(UNPARTITIONED_TABLE, values(spark, 3), "append")])
    assert to_sorted_tuples(Store(spark, store.root).read(UNPARTITIONED_TABLE)) == [
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(read_table(spark, store.root, UNPARTITIONED_TABLE)) == [
        (2,),
        (3,),
    ]


def test_partition_overwrite_replaces_only_written_partitions(spark, store):
    store.commit([Write(PARTITIONED_TABLE, days(spark, (MONDAY, 1), (TUESDAY, 2)))])
    monday_files = store.read(PARTITIONED_TABLE, [MONDAY]).inputFiles()
    store.commit([Write(PARTITIONED_TABLE, days(spark, (TUESDAY, 3)), "partitions")])
    assert to_sorted_tuples(store.read(PARTITIONED_TABLE)) == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert store.read(PARTITIONED_TABLE, [MONDAY]).inputFiles() == monday_files
    [unused_folder] = store.unused_folders()
    assert (
        "version=1-" in unused_folder
        and unused_folder.endswith(str(TUESDAY))
        and Path(unused_folder).exists()
    )


def test_adopted_files_are_visible_until_their_partitions_are_overwritten(
    spark, store, tmp_path
):
    path = str(tmp_path / "existing")
    days(spark, (MONDAY, 1), (TUESDAY, 2)).write.parquet(path)
    store.adopt({PARTITIONED_TABLE: path})
    store.commit([Write(PARTITIONED_TABLE, days(spark, (TUESDAY, 3)), "partitions")])

    reopened = Store(spark, store.root)
    assert to_sorted_tuples(reopened.read(PARTITIONED_TABLE)) == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert [
        to_sorted_tuples(reopened.read(PARTITIONED_TABLE, [day]), "value")
        for day in (MONDAY, TUESDAY)
    ] == [[(1,)], [(3,)]]
    reopened.commit([Write(PARTITIONED_TABLE, days(spark, (TUESDAY, 4)))])
    assert to_sorted_tuples(reopened.read(PARTITIONED_TABLE)) == [(TUESDAY, 4)]
    assert to_sorted_tuples(spark.read.parquet(path)) == [(MONDAY, 1), (TUESDAY, 2)]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.commit(
        [
            Write(UNPARTITIONED_TABLE, values(spark, 1)),
            Write(PARTITIONED_TABLE, days(spark, (MONDAY, 1))),
        ]
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            [
                Write(UNPARTITIONED_TABLE, create_failing_df(spark)),
                Write(PARTITIONED_TABLE, days(spark, (MONDAY, 2))),
            ]
        )
    reopened = Store(spark, store.root)
    assert (
        to_sorted_tuples(reopened.read(UNPARTITIONED_TABLE)),
        to_sorted_tuples(reopened.read(PARTITIONED_TABLE)),
    ) == ([(1,)], [(MONDAY, 1)])


def test_staged_write_is_reused_only_for_matching_label(spark, store):
    store.stage([Write(UNPARTITIONED_TABLE, values(spark, 1))], "first")
    store.stage([Write(UNPARTITIONED_TABLE, values(spark, 2))], "first-try")
    restarted = Store(spark, store.root)
    restarted.commit([Write(UNPARTITIONED_TABLE, create_failing_df(spark))], "first")
    assert to_sorted_tuples(restarted.read(UNPARTITIONED_TABLE)) == [(1,)]
    restarted.commit([Write(UNPARTITIONED_TABLE, values(spark, 3))], "first")
    assert to_sorted_tuples(restarted.read(UNPARTITIONED_TABLE)) == [(3,)]


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.commit([Write(UNPARTITIONED_TABLE, values(spark, 1))])
    with pytest.raises(FileExistsError):
        concurrent_store.commit([Write(UNPARTITIONED_TABLE, values(spark, 2))])
    assert to_sorted_tuples(Store(spark, store.root).read(UNPARTITIONED_TABLE)) == [
        (1,)
    ]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)


def test_task_writes_multiple_month_partitions_without_buffering_all_rows(spark, store):
    root, n_rows = Path(store.root), 3_000_000

    def append_file_count(batches):
        for batch in batches:
            yield batch.append_column(
                "files", pa.repeat(len(list(root.rglob("*.parquet"))), len(batch))
            )

    file_counts = spark.range(n_rows, numPartitions=1).mapInArrow(
        append_file_count, "id bigint, files bigint"
    )
    df = file_counts.withColumn(
        "seen", add_months(lit(MONDAY), (col("id") % 12).cast("int"))
    )
    table = Table.like(
        "sightings", df.schema, ("id",), partition=MONTH, dated_by="seen"
    )
    store.commit([Write(table, df)])
    assert len(store.folders(table)) == 12
    assert to_sorted_tuples(
        store.read(table).agg(count("*"), F.sum("id"), F.max("files"))
    ) == [(n_rows, sum(range(n_rows)), 12)]
