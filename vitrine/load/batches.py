"""Read and write batches of parsed rows, and cast them to the raw table types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import DataType

from vitrine.functions.dates import iso_date, iso_timestamp
from vitrine.functions.prices import decode_options
from vitrine.functions.regions import region_or_other
from vitrine.functions.text import non_empty
from vitrine.operators.rows import drop_missing_keys, keep_last
from vitrine.schemas import (
    BATCH_TABLES,
    DATE,
    ID,
    LISTINGS,
    PRICE_OPTIONS,
    STRING,
    TIMESTAMP,
    Table,
)
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import read_runs, read_table

_TEXT_PARSERS = {
    DATE: iso_date,
    TIMESTAMP: iso_timestamp,
    PRICE_OPTIONS: decode_options,
}


@dataclass(frozen=True)
class Batch:
    """Parsed rows from one or more runs. Each row has a `run_id` and a `seq` that orders duplicate keys."""

    listings: DataFrame
    prices: DataFrame | None = None
    stats: DataFrame | None = None

    def parts(self) -> dict[Table, DataFrame]:
        """Return the DataFrames present in this batch, keyed by batch table."""
        dfs = (self.listings, self.prices, self.stats)
        return {table: df for table, df in zip(BATCH_TABLES, dfs) if df is not None}


def read_batch(
    spark: SparkSession,
    data_dir: str,
    run_ids: Sequence[int] | None = None,
    tables: Sequence[Table] = BATCH_TABLES,
) -> Batch:
    """Read the staged rows from the batch tables, optionally filtered to `run_ids`."""
    run_filter = lit(True) if run_ids is None else col("run_id").isin(*run_ids)
    parts = {
        table: read_table(spark, data_dir, table).filter(run_filter) for table in tables
    }
    return Batch(*map(parts.get, BATCH_TABLES))


def save_batch(store: Store, parts: Mapping[Table, DataFrame]) -> list[DataFrame]:
    """Write DataFrames to the tables used by `read_batch` and read them back. Column types are preserved."""
    writes = [
        Write(Table.like(table.name, df.schema), df) for table, df in parts.items()
    ]
    store.commit(writes)
    return [store.read(write.table) for write in writes]


def filter_loadable_rows(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep batch rows that have an id and belong to one of `runs`, adding that run's columns."""
    return drop_missing_keys(df, ID).join(runs, "run_id")


def read_pending_rows(
    spark: SparkSession, data_dir: str, batch_table: Table
) -> DataFrame:
    """Read the loadable rows of a batch table for all runs that are parsed but not yet loaded."""
    return filter_loadable_rows(
        read_table(spark, data_dir, batch_table), read_runs(spark, data_dir, "parsed")
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if source_type == STRING and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](col(name))
    return col(name).try_cast(target_type)


def _cast_to_table_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns whose type differs from the table schema. Values that cannot be cast become null."""
    return df.withColumns(
        {
            field.name: _cast_column(
                field.name, field.dataType, table.types[field.name]
            )
            for field in df.schema
            if table.types.get(field.name, field.dataType) != field.dataType
        }
    )


def conform_listings(df: DataFrame) -> DataFrame:
    """Cast listing records to the listings table types and fill in defaults. Requires a `run_ts` column."""
    defaults = {
        "is_active": coalesce("is_active", lit(True)),
        "crawled_at": coalesce("crawled_at", "run_ts"),
        "updated_at": col("run_ts"),
    }
    return _cast_to_table_types(df, LISTINGS).withColumns(defaults)


def conform_child_rows(df: DataFrame, table: Table) -> DataFrame:
    """Cast price, stats or history rows to the table's types, setting `crawled_at` to the run timestamp."""
    return _cast_to_table_types(df.withColumn("crawled_at", col("run_ts")), table)


def count_listings_by_region(listings: DataFrame) -> DataFrame:
    """Count distinct listings per run and region."""
    valid_listings = drop_missing_keys(listings, ID).select(
        "run_id", ID, "seq", "location"
    )
    region = region_or_other(non_empty(col("location"))).alias("location")
    latest_listings = keep_last(valid_listings, ["run_id", ID], ["seq"])
    return latest_listings.groupBy("run_id", region).agg(
        count("*").alias("listing_count")
    )
