"""Parsers for the summary, place and booking feeds. Each returns one row per run and request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from vitrine.functions import json_values as J
from vitrine.functions.dates import compact_date, compact_minute
from vitrine.functions.listings import image_url, rank_label
from vitrine.functions.text import non_empty, split_blurb
from vitrine.ingest.responses import get_feed_payloads
from vitrine.schemas import ID, RANKS, RATES

# Mappings from output column to JSON payload field.
_SUMMARY_TEXT_FIELDS = {
    "title": "goodsName",
    "venue": "placeName",
    "category": "genreSubName",
    "genre": "genreName",
    "place_code": "placeCode",
    "age_limit": "viewRateName",
    "hours": "playTime",
}
_SUMMARY_RANK_FIELDS = dict(zip(RANKS, ("dayRank", "weekRank", "monthRank")))
_BOOKING_RATE_FIELDS = dict(
    zip(
        RATES,
        (
            "age10Rate",
            "age20Rate",
            "age30Rate",
            "age40Rate",
            "age50Rate",
            "maleRate",
            "femaleRate",
        ),
    )
)
_SUMMARY_OTHER_FIELDS = (
    "playStartDate",
    "playEndDate",
    "goodsLargeImageUrl",
    "goodsSmallImageUrl",
    "displayTemplate",
)


def _parse_payloads(payloads: DataFrame, *fields: str) -> DataFrame:
    """Parse each payload once into the `members` column read by `_get_field` and `_get_string_field`."""
    return payloads.withColumn("members", J.members(col("payload"), *fields))


def _get_field(name: str) -> Column:
    return col(f"members.{name}")


def _get_string_field(name: str) -> Column:
    return J.string(_get_field(name))


def split_templates(responses: DataFrame) -> DataFrame:
    """Extract the opening hours and plain-text notice from each summary's HTML description."""
    summaries = _parse_payloads(
        get_feed_payloads(responses, "summary"), "displayTemplate"
    )
    return summaries.withColumn(
        "blurb", split_blurb(_get_string_field("displayTemplate"))
    ).select("run_id", ID, "blurb.*")


def parse_sale_times(responses: DataFrame) -> DataFrame:
    """Parse the ticket sale open and close timestamps, in local time."""
    return _parse_payloads(
        get_feed_payloads(responses, "summary"), "saleOpenTime", "saleCloseTime"
    ).select(
        "run_id",
        ID,
        compact_minute(_get_string_field("saleOpenTime")).alias("sale_opens_at"),
        compact_minute(_get_string_field("saleCloseTime")).alias("sale_closes_at"),
    )


def parse_summaries(responses: DataFrame) -> DataFrame:
    """Parse listing details from the summary feed. Missing hours fall back to those in the HTML description."""
    fields = (
        *_SUMMARY_TEXT_FIELDS.values(),
        *_SUMMARY_RANK_FIELDS.values(),
        *_SUMMARY_OTHER_FIELDS,
    )
    summaries = _parse_payloads(
        get_feed_payloads(responses, "summary"), *fields
    ).select(
        "run_id",
        ID,
        *(
            J.text(_get_field(field)).alias(name)
            for name, field in _SUMMARY_TEXT_FIELDS.items()
        ),
        compact_date(_get_string_field("playStartDate")).alias("start_date"),
        compact_date(_get_string_field("playEndDate")).alias("end_date"),
        image_url(
            _get_string_field("goodsLargeImageUrl"),
            _get_string_field("goodsSmallImageUrl"),
        ).alias("image_url"),
        *(
            J.rank(_get_field(field)).alias(name)
            for name, field in _SUMMARY_RANK_FIELDS.items()
        ),
        split_blurb(_get_string_field("displayTemplate")).alias("blurb"),
    )
    derived_columns = {
        "hours": coalesce(non_empty(col("hours")), "blurb.hours", "hours"),
        "rank": rank_label(**{name: col(name) for name in RANKS}),
        "notice": col("blurb.notice"),
    }
    return summaries.withColumns(derived_columns).drop("blurb")


def parse_places(responses: DataFrame) -> DataFrame:
    """Parse addresses and coordinates, deduplicated by run and place."""
    payloads = get_feed_payloads(responses, "place", key="place_code")
    return _parse_payloads(payloads, "placeAddress", "latitude", "longitude").select(
        "run_id",
        "place_code",
        J.text(_get_field("placeAddress")).alias("address"),
        *(
            J.measurement(_get_field(name)).alias(name)
            for name in ("latitude", "longitude")
        ),
    )


def parse_booking_stats(responses: DataFrame) -> DataFrame:
    """Parse buyer age and gender rates, keeping the full payload as a JSON string."""
    bookings = _parse_payloads(get_feed_payloads(responses, "booking"), "ageGender")
    return bookings.withColumn(
        "rates", J.members(_get_field("ageGender"), *_BOOKING_RATE_FIELDS.values())
    ).select(
        "run_id",
        ID,
        *(
            J.measurement(col("rates")[field]).alias(name)
            for name, field in _BOOKING_RATE_FIELDS.items()
        ),
        J.to_json(col("payload")).alias("stats_raw"),
    )
