"""Validate landed detail responses and deduplicate them to one per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from vitrine.functions import json_values as J
from vitrine.schemas import ID

REQUEST_KEY_COLUMNS = ("run_id", "feed", "request_key")


def grade_responses(responses: DataFrame) -> DataFrame:
    """Add each response's validation `outcome` and `payload` (in `json_values` format). Malformed bodies never raise.

    A payload is normally wrapped in an envelope with a success message. The price feed may omit the
    envelope, and the booking feed may double-encode its payload as a JSON string.
    """
    feed, document, envelope, raw_payload, payload = map(
        col, ("feed", "_document", "_envelope", "_sent", "payload")
    )
    is_http_ok = col("http_status") < 400
    omits_envelope = (feed == "prices") & envelope["common"].isNull()
    booking_payload = when(feed == "booking", J.parse_document(J.string(raw_payload)))
    unwrapped = (
        responses.withColumn(
            "_document", when(is_http_ok, J.parse_document(col("body")))
        )
        .withColumn("_envelope", J.members(document, "common", "data"))
        .withColumn("_sent", when(omits_envelope, document).otherwise(envelope["data"]))
        .withColumn("payload", coalesce(booking_payload, raw_payload))
    )
    message = J.string(J.members(envelope["common"], "message")["message"])
    has_expected_type = when(feed == "best_prices", J.is_array(payload)).otherwise(
        J.is_object(payload)
    )
    outcome = (
        when(~is_http_ok.eqNullSafe(True), "http_error")
        .when(envelope.isNull(), "bad_json")
        .when(~(omits_envelope | message.eqNullSafe("success")), "refused")
        .when(J.is_empty(raw_payload), "empty")
        .when(~has_expected_type, "bad_shape")
        .otherwise("ok")
    )
    return unwrapped.select(*responses.columns, outcome.alias("outcome"), payload)


def get_latest_usable_responses(
    responses: DataFrame, key_columns: Sequence[str] = REQUEST_KEY_COLUMNS
) -> DataFrame:
    """Return the payload of the latest usable response per request, ignoring any later failures.

    Partial aggregation deduplicates retries before the shuffle. Unusable rows are skipped inside the
    aggregate, because a filter would be pushed below the projection and parse the JSON again.
    """
    usable_id = when(col("outcome") == "ok", col("response_id"))
    validated = grade_responses(responses).withColumn("_usable_id", usable_id)
    return (
        validated.groupBy(*key_columns)
        .agg(max_by("payload", "_usable_id").alias("payload"))
        .filter("payload IS NOT NULL")
    )


def get_feed_payloads(responses: DataFrame, feed: str, key: str = ID) -> DataFrame:
    """Return a feed's latest usable payload per run and request, with `request_key` renamed to `key`."""
    return get_latest_usable_responses(
        responses.filter(col("feed") == feed).withColumnRenamed("request_key", key),
        ("run_id", key),
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome. Only unusable responses keep their body, for debugging."""
    error_body = when(col("outcome") != "ok", col("body")).alias("body")
    return (
        grade_responses(responses)
        .select(
            "response_id", *REQUEST_KEY_COLUMNS, "outcome", "http_status", error_body
        )
        .distinct()
    )


def flag_chosen_responses(outcomes: DataFrame) -> DataFrame:
    """Flag the latest usable response per request. The join key is `response_id`, so retries cause no skew."""
    latest_ids = (
        outcomes.filter("outcome = 'ok'")
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.max("response_id").alias("response_id"))
    )
    flagged = outcomes.join(
        latest_ids.select("response_id", lit(True).alias("is_chosen")),
        "response_id",
        "left",
    )
    return flagged.fillna(False, ["is_chosen"]).select(
        "response_id", *REQUEST_KEY_COLUMNS, "outcome", "is_chosen"
    )
