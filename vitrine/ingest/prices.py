"""Parsers for the two price feeds: price options, and the best prices used to impute their discounts.

A single response contains all options for a listing. They stay in one array until rows are needed,
which preserves their order without a sort and avoids a groupBy to build `prices_raw`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from vitrine.functions import json_values as J
from vitrine.functions.arrays import flat_map
from vitrine.functions.prices import impute_discount
from vitrine.ingest.responses import get_feed_payloads
from vitrine.operators.rows import unnest
from vitrine.schemas import ID, RATE

LISTING_KEY = ["run_id", ID]

# JSON fields of an item in each feed.
_BEST_PRICE_FIELDS = ("priceGrade", "originPrice", "discountRate")
_OPTION_FIELDS = (
    "seatGrade",
    "priceGrade",
    "priceGradeName",
    "priceTypeCode",
    "salesPrice",
    "originPrice",
    "discountRate",
)


def _parse_items(json_array: Column, fields: Sequence[str]) -> Column:
    """Extract the given fields from each element of a JSON array. Non-object elements become null."""
    return transform(J.elements(json_array), lambda item: J.members(item, *fields))


def _parse_discount_fields(item: Column) -> list[Column]:
    return [
        J.amount(J.zero_if_missing(item["originPrice"])).alias("origin_price"),
        J.percentage(J.zero_if_missing(item["discountRate"])).alias("discount_rate"),
    ]


def parse_best_prices(responses: DataFrame) -> DataFrame:
    """Parse the list price and discount rate per grade, with the listing's first positive rate as `fallback_rate`.

    A duplicated grade keeps the values of its last occurrence and the position of its first.
    """
    item = col("item")
    payloads = get_feed_payloads(responses, "best_prices")
    items = payloads.select(
        *LISTING_KEY, _parse_items(col("payload"), _BEST_PRICE_FIELDS).alias("items")
    )
    grades = (
        unnest(items, "items", "position", "item")
        .withColumn("price_grade", J.string(item["priceGrade"]))
        .filter("price_grade != ''")
        .groupBy(*LISTING_KEY, "price_grade")
        .agg(
            F.min("position").alias("place"),
            max_by(struct(*_parse_discount_fields(item)), "position").alias("last"),
        )
    )
    listing_window = Window.partitionBy(*LISTING_KEY)
    first_positive_rate = min_by(
        "last.discount_rate", when(col("last.discount_rate") > 0, col("place"))
    )
    return grades.select(
        *LISTING_KEY,
        "price_grade",
        row_number().over(listing_window.orderBy("place")).alias("grade_no"),
        "last.*",
        coalesce(first_positive_rate.over(listing_window), lit(0.0)).alias(
            "fallback_rate"
        ),
    )


def _parse_option(seat_grade: Column, price_type: Column, item: Column) -> Column:
    return struct(
        J.text(item["seatGrade"]).alias("seat_grade"),
        J.string(seat_grade["key"]).alias("seat_grade_name"),
        J.text(item["priceGrade"]).alias("price_grade"),
        J.text(item["priceGradeName"]).alias("price_grade_name"),
        J.text(item["priceTypeCode"]).alias("price_type_code"),
        J.string(price_type["key"]).alias("price_type_name"),
        J.amount(item["salesPrice"]).alias("sales_price"),
        *_parse_discount_fields(item),
        item["priceGradeName"].isNotNull().alias("is_named"),
    )


def parse_price_lists(responses: DataFrame) -> DataFrame:
    """Parse each listing's priced `options` in document order. Malformed branches are skipped individually."""

    def parse_seat_options(seat_grade: Column) -> Column:
        return flat_map(
            J.entries(seat_grade["value"]),
            lambda price_type: transform(
                _parse_items(price_type["value"], _OPTION_FIELDS),
                lambda item: _parse_option(seat_grade, price_type, item),
            ),
        )

    options = flat_map(J.entries(col("payload")), parse_seat_options)
    priced_options = F.filter(options, lambda option: option["sales_price"].isNotNull())
    return get_feed_payloads(responses, "prices").select(
        *LISTING_KEY, priced_options.alias("options")
    )


def impute_price_lists(price_lists: DataFrame, best_prices: DataFrame) -> DataFrame:
    """Fill each option's list price and discount rate from its grade's best price, or derive them if missing."""
    grade_entry = struct("price_grade", struct("origin_price", "discount_rate"))
    best_price_lookup = best_prices.groupBy(*LISTING_KEY).agg(
        map_from_entries(collect_list(grade_entry)).alias("best"),
        F.max("fallback_rate").alias("fallback_rate"),
    )

    def apply_best_price(option: Column) -> Column:
        best_price = col("best")[option["price_grade"]]
        origin_price, discount_rate = (
            when(best_price[name] != 0, best_price[name]).otherwise(option[name])
            for name in ("origin_price", "discount_rate")
        )
        return option.withField("origin_price", origin_price).withField(
            "discount_rate", discount_rate
        )

    def impute_option(option: Column) -> Column:
        origin_price, discount_rate = impute_discount(
            option["sales_price"],
            option["origin_price"],
            option["discount_rate"],
            col("fallback_rate"),
        )
        return option.withField("origin_price", origin_price).withField(
            "discount_rate", discount_rate
        )

    options = transform(transform("options", apply_best_price), impute_option)
    return price_lists.join(best_price_lookup, LISTING_KEY, "left").select(
        *LISTING_KEY, options.alias("options")
    )


def price_rows(price_lists: DataFrame) -> DataFrame:
    """Explode price lists into one row per option, numbered from 1 in document order."""
    exploded = unnest(price_lists, "options", "option_no", "option")
    return exploded.select(*LISTING_KEY, "option_no", "option.*").drop("is_named")


def nest_prices(price_lists: DataFrame) -> DataFrame:
    """Convert each listing's options to the stored `prices_raw` array, or null if there are none."""

    def to_price_entry(option: Column) -> Column:
        return struct(
            when(option["is_named"], option["price_grade_name"]).alias("name"),
            option["sales_price"].alias("price"),
            option["price_type_name"].alias("type"),
            option["seat_grade_name"].alias("seat_grade"),
            option["origin_price"].alias("origin_price"),
            option["discount_rate"].try_cast(RATE).alias("discount_rate"),
        )

    entries = when(array_size("options") > 0, transform("options", to_price_entry))
    return price_lists.select(*LISTING_KEY, entries.alias("prices_raw"))
