"""Run the jobs against a store from a scheduler or a shell."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from vitrine.defaults import PAGE_LIMIT
from vitrine.load.batches import read_batch
from vitrine.load.loader import Loader
from vitrine.load.log import build_load_report
from vitrine.models import reports
from vitrine.models.catalog import build_models
from vitrine.plans import catalog, daily, publishing, raw_store
from vitrine.plans.exchange import exchange_with_database
from vitrine.quality.data_tests import check_raw_tables
from vitrine.queries import all_queries
from vitrine.schemas import BATCH_LISTINGS, BATCH_TABLES, RAW_TABLES, RUNS
from vitrine.session import build_session
from vitrine.sources.jdbc import Database
from vitrine.sources.store import Store
from vitrine.sources.tables import read_table
from vitrine.streaming.loads import apply_new_runs

_MAX_DISPLAY_ROWS = 100


def init(
    store: Store,
    copy_from: str | None = None,
    adopt: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the raw tables, empty or from a data directory, and optionally publish their views in a namespace."""
    if copy_from:
        raw_store.import_raw_tables(store, copy_from)
    elif adopt:
        raw_store.adopt_raw_tables(store, adopt)
    else:
        raw_store.create_raw_tables(store)
    if namespace:
        catalog.publish_views(store, namespace)
    return reports.store_counts(*raw_store.read_raw_tables(store).values())


def run_daily(store: Store, data: str, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Load all newly landed crawls and rebuild the marts."""
    return _sort_latest_first(
        daily.run_daily(store, data, read_table(store.spark, data, RUNS), page_limit)
    )


def follow(store: Store, data: str, markers: str) -> DataFrame:
    """Run the run-daily job for runs with new marker files in a directory."""
    apply_new_runs(store, markers, data)
    return _sort_latest_first(build_load_report(store))


def load_crawl(
    store: Store,
    data: str,
    run_id: int,
    page_limit: int = PAGE_LIMIT,
    keep_unseen: bool = False,
) -> DataFrame:
    """Load one crawl without rebuilding the marts, and summarize the store."""
    run = read_table(store.spark, data, RUNS).filter(col("run_id") == run_id)
    return daily.load_and_summarize(store, data, run, page_limit, keep_unseen)


def load_batches(
    store: Store, data: str, listings_only: bool = False, keep_unseen: bool = False
) -> DataFrame:
    """Load pending parsed batches from a data directory."""
    batch_reader = partial(
        read_batch,
        store.spark,
        data,
        tables=[BATCH_LISTINGS] if listings_only else BATCH_TABLES,
    )
    Loader(store, batch_reader, keep_unseen=keep_unseen).load(
        read_table(store.spark, data, RUNS).filter("status = 'parsed'")
    )
    return _sort_latest_first(build_load_report(store))


def build_marts(store: Store, as_of: date) -> DataFrame:
    """Rebuild the marts as of the given date."""
    models = build_models(raw_store.read_raw_tables(store), as_of)
    publishing.publish_models(store, models)
    return publishing.describe_published(store.spark, models)


def publish(store: Store, namespace: str, as_of: date) -> DataFrame:
    """Publish the views and rebuilt marts to the session catalog so other sessions can read them by name."""
    catalog.publish_catalog(store, namespace, as_of)
    return catalog.describe_catalog(store.spark, namespace)


def check(store: Store, as_of: date) -> DataFrame:
    """Run the declared data quality tests. Exit with status 1 if any test fails."""
    return check_raw_tables(store, raw_store.read_raw_tables(store), as_of)


def prune(store: Store, cutoff: date) -> DataFrame:
    """Delete inactive listings that ended before the cutoff date, along with all related rows."""
    return raw_store.delete_retired(
        store, {table: store.read(table.traced) for table in RAW_TABLES}, cutoff
    )


def exchange(
    store: Store, url: str, as_of: date, options_file: Path | None = None
) -> DataFrame:
    """Mirror the raw tables of a database, and publish the marts back to it."""
    options = json.loads(options_file.read_text()) if options_file else {}
    return exchange_with_database(Database(store.spark, url, options), store, as_of)


def query(
    store: Store, name: str, as_of: date | None = None, cutoff: date | None = None
) -> DataFrame:
    """Run a predefined query against a store or a data directory."""
    date_kwargs = {
        parameter: day
        for parameter, day in {"as_of": as_of, "cutoff": cutoff}.items()
        if day
    }
    return all_queries()[name](store.spark, store.root, **date_kwargs)


def _sort_latest_first(report: DataFrame) -> DataFrame:
    return report.orderBy(desc("as_of"), desc("run_id"))


_COMMANDS = (
    init,
    run_daily,
    follow,
    load_crawl,
    load_batches,
    build_marts,
    publish,
    check,
    prune,
    exchange,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "data": {"help": "folder with the run table and the landed feeds or batches"},
        "markers": {"help": "folder in which run markers arrive"},
        "copy_from": {"help": "folder with raw tables to copy"},
        "adopt": {"help": "folder with raw tables to build on where they are"},
        "namespace": {"help": "base name of the catalog namespaces"},
        "run_id": {"type": int},
        "page_limit": {"type": int, "help": "pages to use of each ranking list"},
        "listings_only": {
            "action": "store_true",
            "help": "leave prices and stats as they are",
        },
        "keep_unseen": {
            "action": "store_true",
            "help": "deactivate nothing, for a run that was cut short",
        },
        "as_of": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        "cutoff": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        "url": {"help": "JDBC URL"},
        "options_file": {
            "type": Path,
            "help": "JSON file of JDBC options, such as user and password",
        },
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="root folder of the store")
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder instead of printing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **options[name]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    command, root, output, master, conf = map(
        args.pop, ("command", "store", "output", "master", "conf")
    )
    logging.basicConfig()
    logging.getLogger("vitrine").setLevel(logging.INFO)

    spark = spark or build_session(master, dict(entry.split("=", 1) for entry in conf))
    result = command(Store(spark, root), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return int(command is check and not result.filter("NOT passed").isEmpty())
