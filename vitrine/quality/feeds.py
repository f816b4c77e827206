"""Audits of the landed feeds: response coverage and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    struct,
    transform,
    zeroifnull,
)

from vitrine.functions import json_values as J
from vitrine.ingest.responses import grade_responses, get_latest_usable_responses
from vitrine.operators.rows import union_by_name
from vitrine.schemas import ID
from vitrine.sources.scratch import checkpoint

LISTING_FEEDS = ("summary", "prices", "best_prices", "booking")
OBJECT_FEEDS = ("summary", "place", "booking")


def compute_feed_coverage(list_items: DataFrame, responses: DataFrame) -> DataFrame:
    """Count answered, unusable and unrequested listing IDs per run and feed, plus requested but unlisted IDs."""
    is_ok = (col("outcome") == "ok").alias("is_ok")
    attempts = grade_responses(responses.filter(col("feed").isin(*LISTING_FEEDS)))
    events = union_by_name(
        [
            attempts.select("run_id", col("request_key").alias(ID), "feed", is_ok),
            list_items.select(
                "run_id", ID, explode(lit(list(LISTING_FEEDS))).alias("feed")
            ),
        ]
    )
    requests = events.groupBy("run_id", "feed", ID).agg(
        bool_or(col("is_ok").isNull()).alias("is_listed"),
        bool_or("is_ok").alias("is_ok"),
    )
    conditions = {
        "listed": "is_listed",
        "answered": "is_listed AND is_ok",
        "unusable": "is_listed AND NOT is_ok",
        "unrequested": "is_ok IS NULL",
        "unlisted": "NOT is_listed",
    }
    counts = (
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    )
    return requests.groupBy("run_id", "feed").agg(*counts).filter("listed > 0")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count responses by top-level field and JSON type per run and feed, with the run where each pair first appeared."""
    payloads = get_latest_usable_responses(
        responses.filter(col("feed").isin(*OBJECT_FEEDS))
    )
    field_types = transform(
        J.entries(col("payload")),
        lambda entry: struct(
            J.string(entry["key"]).alias("member"),
            J.type_name(entry["value"]).alias("json_type"),
        ),
    )
    group_keys = ["feed", "member", "json_type"]
    profile = checkpoint(
        payloads.select(
            "run_id",
            "feed",
            posexplode_outer(array_distinct(field_types)).alias("place", "typed"),
        )
        .select("run_id", "feed", "place", "typed.*")
        .groupBy("run_id", *group_keys)
        .agg(
            count("*").alias("response_count"),
            count_if(zeroifnull("place") == 0).alias("leading"),
        )
    )
    # Each payload counts toward `leading` exactly once, even if it has no fields.
    totals = profile.groupBy("run_id", "feed").agg(
        F.sum("leading").alias("feed_responses")
    )
    first_seen = profile.groupBy(*group_keys).agg(F.min("run_id").alias("first_run_id"))
    report = profile.join(first_seen, group_keys).join(totals, ["run_id", "feed"])
    return report.select(
        "run_id", *group_keys, "response_count", "feed_responses", "first_run_id"
    )
