"""Run the streaming jobs by replaying a directory of static tables.

Each table lands in `num_batches` batches, and the job is stopped and restarted between them. The result
does not depend on the number of batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from vitrine.functions.dates import local_epoch_micros
from vitrine.models.reports import count_rows_per_listing
from vitrine.schemas import BATCH_PRICES, DAY, HISTORY, PRICES, RESPONSES, RUNS
from vitrine.sources.store import Store
from vitrine.sources.tables import read_runs, read_table, table_path
from vitrine.streaming import alerts, loads, monitors, pairs
from vitrine.streaming.runner import replay

REPLAY_BATCHES = 2

# Most markers are no-ops, so use more batches to get a restart between two crawls.
MARKER_REPLAY_BATCHES = 3


def _replay_responses(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Store, str], None],
    num_batches: int,
) -> Store:
    store = Store.scratch(spark)
    responses = read_table(spark, data_dir, RESPONSES).drop("body")
    replay(
        responses,
        local_epoch_micros(col("landed_at")),
        partial(job, store),
        num_batches,
    )
    return store


def stream_price_upserts(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Upsert price rows that arrive out of order, and aggregate the final table per listing."""
    store = Store.scratch(spark)
    store.adopt({PRICES: table_path(data_dir, PRICES)})
    job = partial(
        loads.merge_new_prices, store, runs=read_runs(spark, data_dir, "parsed")
    )
    replay(read_table(spark, data_dir, BATCH_PRICES), F.hash("seq"), job, num_batches)
    return loads.compute_price_totals(store.read(PRICES))


def stream_feed_health(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Count requests, throttled responses, errors and late arrivals per feed in ten-minute windows."""
    return _replay_responses(
        spark, data_dir, monitors.monitor_feed_health, num_batches
    ).read(monitors.FEED_HEALTH)


def stream_retry_bursts(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return bursts of repeated requests for the same item, and whether each ended in success."""
    return monitors.read_retry_bursts(
        _replay_responses(spark, data_dir, monitors.monitor_retry_bursts, num_batches)
    )


def stream_price_feed_pairs(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Match each price response with the best-price responses that followed it, if any."""
    return pairs.read_price_pairs(
        _replay_responses(spark, data_dir, pairs.pair_price_feeds, num_batches)
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return every snapshot in which a listing's entry price fell to a new low."""
    store = Store.scratch(spark)
    replay(
        read_table(spark, data_dir, HISTORY),
        unix_date(DAY),
        partial(alerts.alert_on_new_lows, store),
        num_batches,
    )
    return store.read(alerts.PRICE_ALERTS)
