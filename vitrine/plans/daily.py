"""Scheduled job that loads landed crawls into the raw tables and refreshes the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitrine.defaults import PAGE_LIMIT
from vitrine.ingest.crawl import build_batch, read_feeds
from vitrine.load.batches import Batch
from vitrine.load.loader import Loader
from vitrine.load.log import get_last_loaded_run, build_load_report
from vitrine.models.catalog import MODEL_SOURCES, build_models
from vitrine.models.reports import summarize_store
from vitrine.plans.publishing import publish_models
from vitrine.plans.raw_store import read_raw_tables
from vitrine.sources.store import Store


def load_crawls(
    store: Store,
    data_dir: str,
    runs: DataFrame,
    page_limit: int = PAGE_LIMIT,
    keep_unseen: bool = False,
) -> None:
    """Parse and load the `runs` that have fully landed in `data_dir` and have not been loaded yet."""

    def parse_runs(run_ids: Sequence[int]) -> Batch:
        return build_batch(
            Store.scratch(store.spark),
            read_feeds(store.spark, data_dir, run_ids),
            page_limit,
        )

    Loader(store, parse_runs, f"crawl{page_limit}", keep_unseen).load(
        runs.filter("status = 'landed'")
    )


def refresh_marts(store: Store) -> None:
    """Rebuild the marts as of the last loaded run's date, unless they are already up to date."""
    last_run = get_last_loaded_run(store)
    if last_run is None:
        return
    label = f"marts-{last_run.as_of}"
    if store.last_label != label:
        models = build_models(
            {table: store.read(table) for table in MODEL_SOURCES}, last_run.as_of
        )
        publish_models(store, models, label)


def run_daily(
    store: Store, data_dir: str, runs: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Load new crawls, refresh the marts and return the load report. Safe to retry."""
    load_crawls(store, data_dir, runs, page_limit)
    refresh_marts(store)
    return build_load_report(store)


def load_and_summarize(
    store: Store,
    data_dir: str,
    run: DataFrame,
    page_limit: int = PAGE_LIMIT,
    keep_unseen: bool = False,
) -> DataFrame:
    """Load one crawl and summarize the store without refreshing the marts. Return no rows if the crawl is rejected."""
    load_crawls(store, data_dir, run, page_limit, keep_unseen)
    summary = summarize_store(*read_raw_tables(store).values())
    was_rejected = (
        build_load_report(store)
        .filter("outcome != 'refused'")
        .join(run, "run_id", "left_semi")
        .isEmpty()
    )
    return summary.limit(0) if was_rejected else summary
