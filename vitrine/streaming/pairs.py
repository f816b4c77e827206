"""Match each price response with the best-price responses that follow it within a minute.

A stream-stream join would emit every pair, which is quadratic for a heavily retried listing. Instead,
responses that can still match are buffered in a state table, and pairs are counted without being materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit, pmod, struct, when

from vitrine.functions.dates import local_epoch_micros
from vitrine.operators.joins import skew_join
from vitrine.operators.rows import union_by_name
from vitrine.schemas import BIGINT, BOOLEAN, ID, RESPONSES, STRING, Table
from vitrine.sources.scratch import checkpoint
from vitrine.sources.store import Store, Write
from vitrine.streaming.monitors import (
    MAX_OUT_OF_ORDER_HOURS,
    MAX_DELAY_HOURS,
    filter_on_time_responses,
)
from vitrine.streaming.runner import commit_each_batch, read_stream

# Times in this module are in microseconds.
PAIR_WINDOW_MICROS = 60_000_000
_STATE_RETENTION_MICROS = (
    MAX_DELAY_HOURS + MAX_OUT_OF_ORDER_HOURS
) * 3_600_000_000 + PAIR_WINDOW_MICROS

_RESPONSE_COLUMNS = {"response_id": BIGINT, "run_id": BIGINT, ID: STRING}
_TIMING_COLUMNS = {"is_price": BOOLEAN, "fetched": BIGINT, "landed": BIGINT}
_MATCH_COLUMNS = {"match_count": BIGINT, "best_response_id": BIGINT, "lag_ms": BIGINT}

SETTLED_PAIRS = Table("settled_price_pairs", _RESPONSE_COLUMNS | _MATCH_COLUMNS)
WAITING_RESPONSES = Table(
    "waiting_price_responses", _RESPONSE_COLUMNS | _TIMING_COLUMNS | _MATCH_COLUMNS
)


def match_responses(responses: DataFrame) -> DataFrame:
    """Add the match count, lowest matching response ID and lag to that match to each price response.

    Time is split into buckets the size of the match interval. Each interval covers the end of one bucket
    and the start of the next, so two running aggregates per bucket suffice, and a hot listing is
    partitioned by bucket.
    """
    listing_key = ["run_id", ID]
    is_price = col("is_price")
    per_timestamp = responses.groupBy(*listing_key, "fetched").agg(
        bool_or(is_price).alias("is_price"),
        count_if(~is_price).alias("partners"),
        F.min(when(~is_price, struct("response_id", "fetched"))).alias("lowest"),
    )
    # For each timestamp with a price response, add an empty marker row at the end of its match interval.
    interval_ends = per_timestamp.filter(is_price).select(
        *listing_key, "fetched", is_price, lit(1).alias("is_end")
    )
    events = union_by_name(
        [per_timestamp.withColumn("is_end", lit(0)), interval_ends]
    ).withColumns(
        {
            "offset": pmod("fetched", lit(PAIR_WINDOW_MICROS)),
            "slot": col("fetched")
            - pmod("fetched", lit(PAIR_WINDOW_MICROS))
            + col("is_end") * PAIR_WINDOW_MICROS,
        }
    )
    bucket_window = Window.partitionBy(*listing_key, "slot")
    asc_window = bucket_window.orderBy("offset")
    desc_window = bucket_window.orderBy(desc("offset"))
    partial_matches = events.withColumns(
        {
            name: when(col("is_end") == 1, agg_expr.over(asc_window)).otherwise(
                agg_expr.over(desc_window)
            )
            for name, agg_expr in {
                "partners": F.sum("partners"),
                "lowest": F.min("lowest"),
            }.items()
        }
    )
    matches = (
        partial_matches.filter(is_price)
        .groupBy(*listing_key, "fetched")
        .agg(F.sum("partners").alias("match_count"), F.min("lowest").alias("lowest"))
        .selectExpr(
            "*",
            "lowest.response_id AS best_response_id",
            "(lowest.fetched - fetched) DIV 1000 AS lag_ms",
        )
    )
    return skew_join(
        responses,
        matches.drop("lowest"),
        [*listing_key, "fetched"],
        "left",
        spread_by=["response_id"],
    )


def pair_price_feeds(store: Store, landing_dir: str) -> None:
    """Consume both price feeds and finalize each price response once no further match can arrive."""
    successful_responses = filter_on_time_responses(
        read_stream(store.spark, landing_dir, RESPONSES)
    ).filter("http_status < 400")
    price_feeds = successful_responses.filter(
        "feed IN ('prices', 'best_prices')"
    ).select(
        "response_id",
        "run_id",
        col("request_key").alias(ID),
        (col("feed") == "prices").alias("is_price"),
        local_epoch_micros(col("fetched_at")).alias("fetched"),
        local_epoch_micros(col("landed_at")).alias("landed"),
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        responses = checkpoint(
            union_by_name(
                [store.read(WAITING_RESPONSES).drop(*_MATCH_COLUMNS), batch_df]
            ).distinct()
        )
        matched = checkpoint(match_responses(responses))
        is_settled = (
            col("fetched")
            < responses.agg(F.max("landed") - _STATE_RETENTION_MICROS).scalar()
        )
        settled_write = Write(
            SETTLED_PAIRS, matched.filter(is_settled & col("is_price")), "append"
        )
        return [settled_write, Write(WAITING_RESPONSES, matched.filter(~is_settled))]

    commit_each_batch(price_feeds, store, "price_pairs", build_writes)


def read_price_pairs(store: Store) -> DataFrame:
    """Return all price responses so far with their match results, including those not yet finalized."""
    pending_pairs = (
        store.read(WAITING_RESPONSES).filter("is_price").select(SETTLED_PAIRS.columns)
    )
    return union_by_name([store.read(SETTLED_PAIRS), pending_pairs])
