"""Validate batches and stored rows against the raw table constraints. A check passes if it returns no rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from vitrine.functions import json_values as J
from vitrine.functions.dates import iso_date
from vitrine.load.batches import Batch, filter_loadable_rows
from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.operators.rows import drop_missing_keys, union_by_name
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    DATE,
    ID,
    LISTINGS,
    MAX_LENGTHS,
    PRICE_OPTIONS,
    RAW_TABLES,
    RUN_ORDER,
    STRING,
    Table,
)
from vitrine.sources.store import Store, Write

_REQUIRED_COLUMNS = ("title", "sales_price")
_STORED_TYPES = {
    name: data_type for table in RAW_TABLES for name, data_type in table.types.items()
}


def _violation_conditions(field: StructField) -> dict[str, Column]:
    """Map each rule that applies to a batch column to its violation condition."""
    value = col(field.name)
    stored_type = _STORED_TYPES.get(field.name)

    def is_failed_cast(converted: Column) -> Column:
        return value.isNotNull() & converted.isNull()

    rules = {}
    if field.name == ID:
        rules["missing"] = value.isNull() | (value == "")
    if field.name in _REQUIRED_COLUMNS:
        rules["missing"] = value.isNull()
    if field.name in MAX_LENGTHS:
        rules["too_long"] = length(value) > MAX_LENGTHS[field.name]
    if isinstance(stored_type, DecimalType):
        rules["too_large"] = is_failed_cast(value.try_cast(stored_type))
    if field.dataType == STRING and stored_type == DATE:
        rules["bad_date"] = is_failed_cast(iso_date(value))
    if field.dataType == STRING and stored_type == PRICE_OPTIONS:
        rules["bad_json"] = value.isNotNull() & ~J.is_array(
            J.parse_document(value)
        ).eqNullSafe(True)
    return rules


def value_violations(df: DataFrame) -> Column:
    """Build an array column with a (column_name, rule) struct for each value constraint a row violates."""
    violations = (
        when(
            is_violated,
            expr(f"named_struct('column_name', '{field.name}', 'rule', '{rule}')"),
        )
        for field in df.schema
        for rule, is_violated in _violation_conditions(field).items()
    )
    return array_compact(array(*violations))


def _select_with_table_name(
    table: Table, df: DataFrame, *columns: str | Column
) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), *columns)


def quarantine_invalid_rows(store: Store, batch: Batch) -> DataFrame:
    """Write each batch row once, to the accepted or quarantined partition, and return the violations."""
    status = when(array_size("faults") > 0, "quarantined").otherwise("accepted")
    writes = {}
    for table, df in batch.parts().items():
        validated = df.withColumn("faults", value_violations(df)).withColumn(
            "verdict", status
        )
        writes[table] = Write(
            Table.like(f"screened_{table.name}", validated.schema, partition="verdict"),
            validated,
        )
    store.commit(list(writes.values()))
    return union_by_name(
        _select_with_table_name(
            table, store.read(write.table, ["quarantined"]), "seq", inline("faults")
        )
        for table, write in writes.items()
    )


def find_duplicate_keys(batch: Batch) -> DataFrame:
    """Return keys duplicated within a run, with their row count, distinct row count and the `seq` a load keeps."""

    def find_duplicates(table: Table, df: DataFrame) -> DataFrame:
        data_cols = [name for name in df.columns if name != "seq"]
        variants = drop_missing_keys(df, ID).groupBy(*data_cols)
        per_key = variants.agg(
            count("*").alias("copies"), F.max("seq").alias("seq")
        ).groupBy(*table.key)
        key_counts = per_key.agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            F.max("seq").alias("kept_seq"),
        )
        return _select_with_table_name(table, key_counts.filter("row_count > 1"), "*")

    duplicates = union_by_name(
        find_duplicates(table, df) for table, df in batch.parts().items()
    )
    key_cols = [name for name in BATCH_PRICES.key if name in duplicates.columns]
    return duplicates.select(
        "table_name", *key_cols, "row_count", "variant_count", "kept_seq"
    )


def find_orphan_rows(
    batch: Batch, stored_listings: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return price and stats rows whose listing is neither stored nor present in the same or an earlier run."""
    run_order = struct(*RUN_ORDER)
    listings = union_by_name(
        [
            stored_listings.select(ID, lit(True).alias("is_stored")),
            filter_loadable_rows(batch.listings, runs),
        ]
    )
    parents = listings.groupBy(ID).agg(
        F.max("is_stored").alias("is_stored"), F.min(run_order).alias("first_run")
    )
    children = union_by_name(
        _select_with_table_name(
            table, filter_loadable_rows(df, runs), "seq", ID, *RUN_ORDER
        )
        for table, df in batch.parts().items()
    ).filter(col("table_name") != BATCH_LISTINGS.name)
    has_listing = (col("is_stored") | (col("first_run") <= run_order)).eqNullSafe(True)
    joined = broadcast_or_skew_join(children, parents, [ID], "left", spread_by=["seq"])
    return joined.filter(~has_listing).select("table_name", "seq", "run_id", ID)


def find_batch_violations(
    batch: Batch, stored_listings: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the invalid values and orphan rows in a batch, one row per violation."""
    invalid_values = [
        _select_with_table_name(
            table, df, "seq", "run_id", ID, inline(value_violations(df))
        )
        for table, df in batch.parts().items()
    ]
    orphans = find_orphan_rows(batch, stored_listings, runs).withColumns(
        {"column_name": lit(ID), "rule": lit("orphan")}
    )
    return union_by_name([*invalid_values, orphans])


def count_stored_violations(raw_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations in the stored tables by listing and rule, since Parquet does not enforce constraints.

    In addition to the value rules, 'repeated_key' counts duplicates beyond the first row of each key,
    and 'orphan' counts rows with no matching listing.
    """
    violations = []
    for table, df in raw_tables.items():
        duplicates = df.groupBy(*table.key).count().filter("count > 1")
        orphans = df.groupBy(ID).count().join(raw_tables[LISTINGS], ID, "left_anti")
        checks = [
            df.select(ID, inline(value_violations(df)), lit(1).alias("count")),
            duplicates.selectExpr(ID, "'repeated_key' AS rule", "count - 1 AS count"),
            *([] if table is LISTINGS else [orphans.withColumn("rule", lit("orphan"))]),
        ]
        violations.append(_select_with_table_name(table, union_by_name(checks), "*"))
    return (
        union_by_name(violations)
        .groupBy("table_name", ID, "rule", "column_name")
        .agg(F.sum("count").alias("row_count"))
    )
