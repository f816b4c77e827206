from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.support import to_sorted_tuples, write_tables
from vitrine.load.batches import read_batch
from vitrine.load.loader import LOAD_VIOLATIONS, Loader
from vitrine.load.log import LOAD_LOG
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    HISTORY,
    ID,
    LISTINGS,
    PRICES,
    RAW_TABLES,
    RUNS,
    STATS,
)
from vitrine.sources.store import Write
from vitrine.sources.tables import read_table


def run(run_id, day, hour):
    return {
        "run_id": run_id,
        "as_of": date(2026, 6, day),
        "run_ts": datetime(2026, 6, day, hour),
        "status": "parsed",
    }


def make_batch_rows(*rows):
    return [
        {"seq": seq, "run_id": run_id, ID: listing_id, **values}
        for seq, (run_id, listing_id, values) in enumerate(rows)
    ]


def read_store_contents(store):
    return [
        to_sorted_tuples(store.read(table))
        for table in (*RAW_TABLES, LOAD_LOG, LOAD_VIOLATIONS)
    ]


@pytest.fixture(scope="module")
def week_dir(tmp_path_factory):
    """Write five runs: day 1, its rerun with only A, day 2, an empty day 3, and a stale run predating them all."""
    tables = {
        RUNS: [run(1, 1, 6), run(2, 1, 9), run(3, 2, 6), run(4, 3, 6), run(5, 1, 0)],
        BATCH_LISTINGS: make_batch_rows(
            (1, "A", {"title": "first", "latitude": 1.0}),
            (1, "A", {"title": "second", "notice": "open", "week_rank": 9}),
            (1, "B", {"title": "other", "latitude": 2.0}),
            (2, "A", {"title": "second", "notice": "open", "week_rank": 4}),
            (3, "A", {"title": "third", "latitude": 3.0}),
            (3, "B", {}),
            (4, "", {"title": "no id"}),
            (5, "A", {"title": "outdated"}),
        ),
        BATCH_PRICES: make_batch_rows(
            (1, "A", {"price_grade": "p1", "sales_price": 1}),
            (1, "A", {"price_grade": "p2", "sales_price": 2}),
            (3, "A", {"price_grade": "p1", "sales_price": 3}),
            (4, "A", {"price_grade": "p1", "sales_price": 4}),
        ),
        BATCH_STATS: make_batch_rows(
            (1, "A", {"male_rate": 1.005}), (1, "B", {}), (1, "Z", {})
        ),
    }
    return write_tables(tmp_path_factory.mktemp("week"), tables)


@pytest.fixture
def months_dir(tmp_path):
    """Write listings last updated in January, February and May, plus a June run with only the February listing."""
    last_updated = {
        "january": datetime(2026, 1, 9),
        "february": datetime(2026, 2, 9),
        "may": datetime(2026, 5, 9),
    }
    tables = {
        LISTINGS: [
            {ID: month, "updated_at": ts, "is_active": month == "may"}
            for month, ts in last_updated.items()
        ],
        PRICES: [
            {ID: month, "sales_price": 1, "crawled_at": ts}
            for month, ts in last_updated.items()
        ],
        RUNS: [run(1, 1, 6)],
        BATCH_LISTINGS: make_batch_rows((1, "february", {})),
        BATCH_PRICES: make_batch_rows((1, "february", {"sales_price": 2})),
    }
    return write_tables(tmp_path / "months", tables)


def load_and_check_months(store, data_dir):
    Loader(store, partial(read_batch, store.spark, data_dir)).load(
        read_table(store.spark, data_dir, RUNS)
    )
    assert to_sorted_tuples(store.read(PRICES), ID, "sales_price") == [
        ("february", 2),
        ("january", 1),
        ("may", 1),
    ]
    assert to_sorted_tuples(store.read(LISTINGS), ID, "is_active") == [
        ("february", True),
        ("january", False),
        ("may", False),
    ]


def test_unpartitioned_table_is_partitioned_by_month_on_next_load(
    spark, store, months_dir
):
    unpartitioned_tables = [
        replace(table, partition=None, dated_by=None) for table in (LISTINGS, PRICES)
    ]
    store.commit(
        [
            Write(table, read_table(spark, months_dir, table))
            for table in unpartitioned_tables
        ]
    )
    load_and_check_months(store, months_dir)
    assert len(store.folders(PRICES)) == 3
