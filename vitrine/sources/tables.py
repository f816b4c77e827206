"""Input table readers. Each table comes from a store at the data directory, or from `<table name>.parquet` in it."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.operators.joins import broadcast_if_small
from vitrine.schemas import RUNS, Table
from vitrine.sources.store import Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Store tables use the stored schema and all come from the same commit."""
    store = Store(spark, data_dir)

    def scan_table(table: Table) -> DataFrame:
        if store.has(table):
            return store.read(store.table(table.name)).select(table.columns)
        return spark.read.schema(table.schema).parquet(table_path(data_dir, table))

    return [scan_table(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_runs(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Read crawl runs, optionally filtered by status, with a broadcast hint if the result is small enough."""
    runs = read_table(spark, data_dir, RUNS)
    return broadcast_if_small(runs.where(col("status") == status) if status else runs)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of parameter rows, embedded in the plan as a local relation. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
