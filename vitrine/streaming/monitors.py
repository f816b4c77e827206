"""Streaming monitors for a crawl in progress.

Responses are expected in landing order. State expires by landing time only, so clock skew on one
fetcher cannot evict the responses of other fetchers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, pmod

from vitrine.functions.dates import as_event_time, local_epoch_micros
from vitrine.ingest.responses import REQUEST_KEY_COLUMNS
from vitrine.operators.merge import upsert
from vitrine.operators.rows import union_by_name
from vitrine.schemas import BIGINT, BOOLEAN, RESPONSES, STRING, TIMESTAMP, Table
from vitrine.session import setting
from vitrine.sources.scratch import checkpoint
from vitrine.sources.store import Store, Write
from vitrine.streaming.runner import run_available_now, commit_each_batch, read_stream

HEALTH_WINDOW = "10 minutes"
LATE_THRESHOLD = "10 minutes"
BURST_GAP_SECONDS = 300

# Responses that land more than this long after being fetched are excluded from bursts and pairs.
MAX_DELAY_HOURS = 24

# How far out of landing order a delivery may arrive before its state is evicted.
MAX_OUT_OF_ORDER_HOURS = 1

# The SQL predicate counted by each metric column of the health table.
_HEALTH_COUNT_CONDITIONS = {
    "responses": "true",
    "timeouts": "http_status IS NULL",
    "throttled": "http_status = 429",
    "other_errors": "http_status >= 400 AND http_status != 429",
    "late": f"landed_at > fetched_at + INTERVAL {LATE_THRESHOLD}",
}
FEED_HEALTH = Table(
    "feed_health",
    {
        "window_start": TIMESTAMP,
        "feed": STRING,
        **dict.fromkeys(_HEALTH_COUNT_CONDITIONS, BIGINT),
    },
    key=("window_start", "feed"),
)

_BURST_COLUMNS = {
    **{name: RESPONSES.types[name] for name in REQUEST_KEY_COLUMNS},
    "started_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
    "attempts": BIGINT,
    "failures": BIGINT,
    "recovered": BOOLEAN,
}
CLOSED_BURSTS = Table("closed_retry_bursts", _BURST_COLUMNS)
# Request sessions that a response can still extend, including those that do not yet qualify as bursts.
OPEN_BURSTS = Table("open_retry_bursts", _BURST_COLUMNS | {"response_id": BIGINT})
SEEN_RESPONSES = Table(
    "seen_retry_responses", {"response_id": BIGINT, "landed_at": TIMESTAMP}
)

_BURST_CONDITION = "attempts > 1 AND failures > 0"


def filter_on_time_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(
        f"landed_at <= fetched_at + INTERVAL {MAX_DELAY_HOURS} HOURS"
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, using a watermark that allows for out-of-order arrival.

    Streaming deduplication has no map-side combine, so each task deduplicates locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    metadata = responses.drop("body")
    return (
        metadata.mapInArrow(deduplicate_batches, metadata.schema)
        .withColumn("event_time", as_event_time(col("landed_at")))
        .withWatermark("event_time", f"{MAX_OUT_OF_ORDER_HOURS} hours")
        .dropDuplicates(["response_id", "event_time"])
    )


def monitor_feed_health(store: Store, landing_dir: str) -> None:
    """Update `feed_health` with response, error and late-arrival counts per feed and fetch-time window.

    The watermark is on landing time, which duplicates share. There are few windows, so they are never
    closed and a response is counted in its own window however late it arrives.
    """
    windowed_counts = (
        _deduplicate_responses(read_stream(store.spark, landing_dir, RESPONSES))
        .groupBy(F.window("fetched_at", HEALTH_WINDOW), "feed")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _HEALTH_COUNT_CONDITIONS.items()
            )
        )
        .select(
            col("window.start").alias("window_start"), "feed", *_HEALTH_COUNT_CONDITIONS
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.commit(
            [
                Write(
                    FEED_HEALTH,
                    upsert(
                        store.read(FEED_HEALTH), checkpoint(batch_df), FEED_HEALTH.key
                    ),
                )
            ]
        )

    # No output waits for the watermark to advance, so a no-data micro-batch would have nothing to write.
    with setting(
        store.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    ):
        run_available_now(
            windowed_counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
            store,
            FEED_HEALTH.name,
        )


def _aggregate_bursts(partial_bursts: DataFrame, group_key: Column | str) -> DataFrame:
    totals = partial_bursts.groupBy(*REQUEST_KEY_COLUMNS, group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        max_by("recovered", "response_id").alias("recovered"),
        F.max("response_id").alias("response_id"),
    )
    return totals.select(OPEN_BURSTS.columns)


def extend_bursts(bursts: DataFrame, responses: DataFrame) -> DataFrame:
    """Sessionize responses into the open bursts, merging any at most `BURST_GAP_SECONDS` apart.

    Responses are pre-aggregated into gap-sized time buckets, so elapsed time bounds the row count of a hot key.
    """
    is_failure = expr("http_status IS NULL OR http_status >= 400")
    attempts = responses.withColumns(
        {
            "started_at": col("fetched_at"),
            "ended_at": col("fetched_at"),
            "attempts": lit(1),
            "failures": is_failure.cast("int"),
            "recovered": ~is_failure,
        }
    )
    start_micros = local_epoch_micros(col("started_at"))
    gap_micros = BURST_GAP_SECONDS * 1_000_000
    partial_bursts = union_by_name(
        [
            bursts,
            _aggregate_bursts(
                attempts, start_micros - pmod(start_micros, lit(gap_micros))
            ),
        ]
    )

    window = Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy(
        "started_at", "response_id"
    )
    max_previous_end = F.max(local_epoch_micros(col("ended_at"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_bursts.withColumn(
        "is_first", start_micros - max_previous_end > gap_micros
    )
    return _aggregate_bursts(
        flagged.withColumn("burst_no", count_if("is_first").over(window)), "burst_no"
    )


def monitor_retry_bursts(store: Store, landing_dir: str) -> None:
    """Detect bursts of repeated requests that include at least one failure.

    A burst stays in `open_retry_bursts` until no late response can change it, and is then appended to
    `closed_retry_bursts`.
    """
    responses = filter_on_time_responses(
        read_stream(store.spark, landing_dir, RESPONSES)
    ).drop("body")
    state_retention = expr(
        f"INTERVAL {(MAX_DELAY_HOURS + MAX_OUT_OF_ORDER_HOURS) * 3600 + BURST_GAP_SECONDS} SECONDS"
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        previously_seen = store.read(SEEN_RESPONSES)
        new_responses = checkpoint(
            batch_df.distinct().join(previously_seen, "response_id", "left_anti")
        )
        bursts = checkpoint(extend_bursts(store.read(OPEN_BURSTS), new_responses))
        seen_responses = union_by_name(
            [previously_seen, new_responses.select(SEEN_RESPONSES.columns)]
        )
        watermark = seen_responses.agg(F.max("landed_at") - state_retention).scalar()
        is_closed = col("ended_at") < watermark
        return [
            Write(
                CLOSED_BURSTS,
                bursts.filter(is_closed).filter(_BURST_CONDITION),
                "append",
            ),
            Write(OPEN_BURSTS, bursts.filter(~is_closed)),
            Write(SEEN_RESPONSES, seen_responses.filter(col("landed_at") >= watermark)),
        ]

    commit_each_batch(responses, store, "retry_bursts", build_writes)


def read_retry_bursts(store: Store) -> DataFrame:
    """Return all retry bursts detected so far, both closed and open."""
    return union_by_name(
        [
            store.read(CLOSED_BURSTS),
            store.read(OPEN_BURSTS)
            .filter(_BURST_CONDITION)
            .select(CLOSED_BURSTS.columns),
        ]
    )
