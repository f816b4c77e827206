"""Publish models to the Spark catalog so that any session sharing it can query them by name.

<base>_raw            views of the raw tables, which reflect every commit, and `running_listings`
<base>_raw_staging    staging views
<base>_raw_marts      mart tables, which change only when republished
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.models import views
from vitrine.models.catalog import (
    MART_NAMES,
    MODEL_SOURCES,
    STAGING_NAMES,
    build_models,
)
from vitrine.plans.publishing import describe_models
from vitrine.schemas import Table
from vitrine.sources.store import Store, Write


@dataclass(frozen=True)
class Namespaces:
    base: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", self.base, re.ASCII):
            raise ValueError(f"{self.base!r} is no plain name for a namespace")

    @property
    def raw(self) -> str:
        return f"{self.base}_raw"

    @property
    def staging(self) -> str:
        return f"{self.raw}_staging"

    @property
    def marts(self) -> str:
        return f"{self.raw}_marts"


def _create_namespace(store: Store, name: str) -> None:
    store.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {{path}}",
        path=f"{store.uri}/_namespaces/{name}",
    )


def publish_views(store: Store, namespace: str, as_of: date | None = None) -> None:
    """Publish `running_listings` and the staging views. If `as_of` is omitted, they use the date at query time."""
    namespaces = Namespaces(namespace)
    for name in (namespaces.raw, namespaces.staging):
        _create_namespace(store, name)
    store.expose(namespaces.raw, MODEL_SOURCES)
    queries = {
        f"{namespaces.staging}.{model}": sql
        for model, sql in views.staging_views(namespaces.raw, as_of).items()
    }
    for name, sql in (
        queries
        | {
            f"{namespaces.raw}.running_listings": views.running_view(
                namespaces.raw, as_of
            )
        }
    ).items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def _set_table_location(
    spark: SparkSession, name: str, table: Table, path: str
) -> None:
    """Atomically point an external table at `path`. An existing table is recreated only if its schema changed."""
    if (
        spark.catalog.tableExists(name)
        and spark.table(name).schema.simpleString() == table.schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
    else:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not a published mart")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet", table.schema)


def publish_catalog(store: Store, namespace: str, as_of: date) -> None:
    """Publish the four views and rebuild the four marts under stable table names.

    All marts are written before any table location changes, so a failed rebuild leaves the previous versions readable.
    Spark caches file listings per session, so a session that has read a mart needs `REFRESH TABLE` to see new data.
    """
    namespaces = Namespaces(namespace)
    marts = build_models(
        {table: store.read(table) for table in MODEL_SOURCES}, as_of
    ).marts
    writes = {
        model: Write(Table.like(f"{namespaces.marts}.{model}", df.schema), df)
        for model, df in marts.items()
    }
    store.commit(list(writes.values()))

    publish_views(store, namespace, as_of)
    _create_namespace(store, namespaces.marts)
    for table in (write.table for write in writes.values()):
        (folder,) = store.folders(table)
        _set_table_location(
            store.spark, table.name, table, f"{store.uri}/{table.name}/{folder}"
        )


def describe_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the type, row count and listing count of each published model, as seen by this session."""
    namespaces = Namespaces(namespace)
    models = {
        namespaces.raw: ["running_listings"],
        namespaces.staging: STAGING_NAMES,
        namespaces.marts: MART_NAMES,
    }
    tables = [
        spark.catalog.getTable(f"{database}.{model}")
        for database in models
        for model in models[database]
    ]
    table_types = {
        f"{table.database}.{table.name}": (
            "view" if table.tableType == "VIEW" else "table"
        )
        for table in tables
    }
    return describe_models(spark, table_types)
