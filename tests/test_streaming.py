"""Test edge cases of the streaming jobs, restarting the job before each input batch."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    create_table_df,
    to_sorted_tuples,
    write_tables,
)
from vitrine.load.batches import read_batch
from vitrine.load.loader import Loader
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    DAY,
    HISTORY,
    ID,
    PRICES,
    RESPONSES,
    RUNS,
)
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import read_table
from vitrine.streaming import alerts, loads, monitors, pairs

SECONDS_PER_DAY = 86_400


def timestamp_at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def make_response(response_id, fetched, delay=0, status=200, feed="summary", key="a"):
    timestamps = {
        "fetched_at": timestamp_at(fetched),
        "landed_at": timestamp_at(fetched + delay),
    }
    return {
        "response_id": response_id,
        "run_id": 1,
        "feed": feed,
        "request_key": key,
        "http_status": status,
        **timestamps,
    }


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write each batch to the landing directory, run the job on a reopened store, and return the final store."""

    def run(job, table, *batches) -> Store:
        landing_dir = str(tmp_path / "landing")
        for batch in batches:
            create_table_df(spark, table, batch).coalesce(1).write.mode(
                "append"
            ).parquet(landing_dir)
            job(Store(spark, store.root), landing_dir)
        return Store(spark, store.root)

    return run


def test_feed_health_deduplicates_and_counts_late_rows_by_event_time(deliver):
    boundary_response = make_response(2, 600, status=429)
    store = deliver(
        monitors.monitor_feed_health,
        RESPONSES,
        [
            make_response(1, 599.999999, status=None),
            boundary_response,
            boundary_response,
        ],
        [
            boundary_response,
            make_response(3, 1, delay=600),
            make_response(4, 9 * SECONDS_PER_DAY),
        ],
        [make_response(5, 2, delay=10 * SECONDS_PER_DAY, status=500)],
    )
    assert_same_rows(
        store.read(monitors.FEED_HEALTH).drop("feed").collect(),
        [
            (timestamp_at(0), 3, 1, 0, 1, 1),
            (timestamp_at(600), 1, 0, 1, 0, 0),
            (timestamp_at(9 * SECONDS_PER_DAY), 1, 0, 0, 0, 0),
        ],
    )


def test_late_response_merges_two_retry_bursts(deliver):
    store = deliver(
        monitors.monitor_retry_bursts,
        RESPONSES,
        [
            make_response(1, 0, status=500),
            make_response(3, 600),
            make_response(4, 900.000001),
            make_response(5, SECONDS_PER_DAY, key="b"),
        ],
        [
            make_response(2, 300, delay=SECONDS_PER_DAY, status=None),
            make_response(6, 750, delay=SECONDS_PER_DAY + 1),
        ],
        [
            make_response(7, 3 * SECONDS_PER_DAY),
            make_response(8, 3 * SECONDS_PER_DAY, status=429),
        ],
    )
    closed_burst = (timestamp_at(0), timestamp_at(600), 3, 2, True)
    open_burst = (
        timestamp_at(3 * SECONDS_PER_DAY),
        timestamp_at(3 * SECONDS_PER_DAY),
        2,
        1,
        False,
    )
    columns = ("started_at", "ended_at", "attempts", "failures", "recovered")
    assert to_sorted_tuples(monitors.read_retry_bursts(store), *columns) == [
        closed_burst,
        open_burst,
    ]
    assert to_sorted_tuples(store.read(monitors.OPEN_BURSTS), *columns) == [open_burst]


def test_future_event_time_does_not_affect_other_bursts(deliver):
    future_response = make_response(1, 2 * SECONDS_PER_DAY, delay=-2 * SECONDS_PER_DAY)
    store = deliver(
        monitors.monitor_retry_bursts,
        RESPONSES,
        [future_response],
        [make_response(2, 10, status=500, key="z")],
        [make_response(2, 10, status=500, key="z"), make_response(3, 20, key="z")],
    )
    assert to_sorted_tuples(
        monitors.read_retry_bursts(store).drop("run_id", "feed")
    ) == [("z", timestamp_at(10), timestamp_at(20), 2, 1, True)]


def test_price_pairing_uses_inclusive_bounds_and_waits_for_late_matches(deliver):
    def make_best_prices(response_id, fetched, **kwargs):
        return make_response(response_id, fetched, feed="best_prices", **kwargs)

    store = deliver(
        pairs.pair_price_feeds,
        RESPONSES,
        [
            make_best_prices(1, 29.999),
            make_best_prices(5, 30),
            make_best_prices(6, 31, status=500),
            make_best_prices(8, 90.000001),
            make_response(2, 30, 99, feed="prices"),
        ],
        [
            make_response(2, 30, 99, feed="prices"),
            make_best_prices(4, 90, delay=SECONDS_PER_DAY),
            make_best_prices(3, 40, delay=SECONDS_PER_DAY + 99),
        ],
        [make_response(9, 3 * SECONDS_PER_DAY, feed="prices")],
    )
    assert to_sorted_tuples(pairs.read_price_pairs(store).drop("run_id", ID)) == [
        (2, 2, 4, 60_000),
        (9, 0, None, None),
    ]
    assert to_sorted_tuples(store.read(pairs.WAITING_RESPONSES), "response_id") == [
        (9,)
    ]


def test_batch_replay_after_post_commit_failure_is_idempotent(deliver, monkeypatch):
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up crash"
    ):
        patched.setattr(Store, "commit", commit_then_fail)
        deliver(
            pairs.pair_price_feeds,
            RESPONSES,
            [make_response(n, n * 2 * SECONDS_PER_DAY, feed="prices") for n in (1, 2)],
        )
    store = deliver(pairs.pair_price_feeds, RESPONSES, [])
    assert to_sorted_tuples(pairs.read_price_pairs(store), "response_id") == [
        (1,),
        (2,),
    ]


def test_lowest_price_state_persists_across_restarts(deliver):
    def make_snapshot(day, *prices):
        return {
            ID: "a",
            DAY: date(2026, 6, day),
            "prices_raw": [{"price": price} for price in prices],
        }

    store = deliver(
        alerts.alert_on_new_lows,
        HISTORY,
        [make_snapshot(2, 1600), make_snapshot(1, 1600, 0)],
        [make_snapshot(3, 0), make_snapshot(4, 2000), make_snapshot(5, 1700)],
        [make_snapshot(7, 750), make_snapshot(6, 1500)],
    )
    assert to_sorted_tuples(store.read(alerts.PRICE_ALERTS).drop(ID)) == [
        (date(2026, 6, 6), 1500, 1600, date(2026, 6, 1), Decimal("6.3")),
        (date(2026, 6, 7), 750, 1500, date(2026, 6, 6), Decimal("50.0")),
    ]


def test_late_stale_price_does_not_overwrite_newer_price(spark, store, deliver):
    def make_price(seq, run_id, amount):
        return {"seq": seq, "run_id": run_id, ID: "a", "sales_price": amount}

    runs = create_table_df(
        spark, RUNS, [{"run_id": run_id, "run_ts": NOON} for run_id in (1, 2)]
    )
    existing_rows = [
        {ID: listing_id, "sales_price": 1, "crawled_at": timestamp_at(SECONDS_PER_DAY)}
        for listing_id in "ab"
    ]
    store.commit([Write(PRICES, create_table_df(spark, PRICES, existing_rows))])
    merged = deliver(
        lambda job_store, landing_dir: loads.merge_new_prices(
            job_store, landing_dir, runs
        ),
        BATCH_PRICES,
        [make_price(5, 2, 30)],
        [make_price(9, 1, 10), make_price(4, 2, 20)],
    )
    assert to_sorted_tuples(merged.read(PRICES), ID, "sales_price") == [
        ("a", 30),
        ("b", 1),
    ]


def test_interleaved_streaming_and_batch_loads_keep_latest_prices(
    spark, store, deliver, tmp_path
):
    def make_price(run_id, listing_id, amount):
        return {"seq": amount, "run_id": run_id, ID: listing_id, "sales_price": amount}

    tables = {
        RUNS: [
            {"run_id": run_id, "as_of": NOON.date(), "run_ts": timestamp_at(run_id)}
            for run_id in (1, 2, 3)
        ],
        BATCH_LISTINGS: [{"seq": 1, "run_id": 2, ID: "c"}],
        BATCH_PRICES: [make_price(2, "b", 201), make_price(2, "c", 202)],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    runs = read_table(spark, data_dir, RUNS)
    run_stream = partial(
        deliver, partial(loads.merge_new_prices, runs=runs), BATCH_PRICES
    )

    Loader(
        run_stream([make_price(3, "a", 300), make_price(3, "b", 301)]),
        partial(read_batch, spark, data_dir),
    ).load(runs)
    merged = run_stream([make_price(1, "a", 100), make_price(1, "c", 102)])
    assert to_sorted_tuples(merged.read(PRICES), ID, "sales_price") == [
        ("a", 300),
        ("b", 301),
        ("c", 202),
    ]
