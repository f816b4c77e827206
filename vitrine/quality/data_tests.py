"""Declarative uniqueness and not-null tests for the raw tables and models."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from vitrine.models.catalog import build_models
from vitrine.operators.rows import union_by_name
from vitrine.schemas import (
    DAY,
    HISTORY,
    ID,
    LISTINGS,
    PRICES,
    RAW_TABLES,
    STATS,
    STRING,
    Table,
    struct_of,
)
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import literal_table

_TEST_COLUMNS = dict.fromkeys(("relation", "column_name", "test"), STRING)
TEST_FAILURES = Table("data_test_failures", {**_TEST_COLUMNS, "offender": STRING})


@dataclass(frozen=True)
class DataTest:
    relation: str
    column_name: str
    test: Literal["not_null", "unique"]

    def labels(self) -> Column:
        return struct(*(lit(value).alias(name) for name, value in asdict(self).items()))


DECLARED_TESTS = (
    *(DataTest(table.name, ID, "not_null") for table in RAW_TABLES),
    *(
        DataTest(model, ID, "not_null")
        for model in ("stage_listings", "stage_prices", "stage_stats", "mart_current")
    ),
    DataTest(LISTINGS.name, "title", "not_null"),
    DataTest(PRICES.name, "sales_price", "not_null"),
    DataTest(STATS.name, DAY, "not_null"),
    DataTest(HISTORY.name, DAY, "not_null"),
    *(
        DataTest(relation, ID, "unique")
        for relation in (LISTINGS.name, "stage_listings", "mart_current")
    ),
)


def _find_failures(df: DataFrame, tests: Sequence[DataTest]) -> Iterator[DataFrame]:
    """Yield a relation's failures: rows with nulls (one scan for all columns), then duplicate values with counts."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("offender")
    if null_checks := {
        test: col(test.column_name).isNull()
        for test in tests
        if test.test == "not_null"
    }:
        failed_tests = array_compact(
            array(
                *(when(is_null, test.labels()) for test, is_null in null_checks.items())
            )
        )
        yield df.filter(reduce(or_, null_checks.values())).select(
            inline(failed_tests), row_json
        )
    for test in tests:
        if test.test == "unique":
            duplicates = (
                df.dropna(subset=test.column_name)
                .groupBy(test.column_name)
                .count()
                .filter("count > 1")
            )
            yield duplicates.select(inline(array(test.labels())), row_json)


def run_tests(
    store: Store, relations: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Run the tests, write failing records to `data_test_failures` as JSON, and return one result row per test."""
    by_relation = {
        test.relation: [other for other in tests if other.relation == test.relation]
        for test in tests
    }
    failures = (
        df
        for name, relation_tests in by_relation.items()
        for df in _find_failures(relations[name], relation_tests)
    )
    store.commit([Write(TEST_FAILURES, union_by_name(failures))])
    tests_df = literal_table(
        store.spark, [asdict(test) for test in tests], struct_of(_TEST_COLUMNS)
    )
    counts = (
        union_by_name([tests_df, store.read(TEST_FAILURES)])
        .groupBy(*_TEST_COLUMNS)
        .agg(count("offender").alias("failures"))
    )
    return counts.withColumn("passed", col("failures") == 0)


def check_raw_tables(
    store: Store, raw_tables: Mapping[Table, DataFrame], as_of: date
) -> DataFrame:
    """Run the declared tests on the raw tables and on the models built from them for the `as_of` date."""
    models = build_models(raw_tables, as_of)
    relations = (
        {table.name: df for table, df in raw_tables.items()}
        | models.views
        | models.marts
    )
    return run_tests(store, relations, DECLARED_TESTS)
