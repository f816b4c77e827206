"""Column expressions for price option metrics, price bands, discounts and imputed list prices."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    rint,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from vitrine.functions import json_values as J
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.numbers import rounded_ratio
from vitrine.schemas import PRICE_OPTIONS, RATE

# Keyword that identifies a price type as a discount.
DISCOUNT_MARKER = "할인"

# Price band labels keyed by lower bound in KRW, and the label for listings without a price.
PRICE_BANDS: Mapping[int, str] = {
    0: "1만원 미만",
    10_000: "1만~2만원",
    20_000: "2만~3만원",
    30_000: "3만~5만원",
    50_000: "5만원 이상",
}
UNKNOWN_PRICE_LABEL = "가격 미정"


def paid_prices(options: Column) -> Column:
    """Return the positive prices in an option array, including duplicates."""
    return F.filter(options["price"], lambda price: price > 0)


def lowest_price(options: Column) -> Column:
    """Return the lowest positive price, or null if there is none."""
    return array_min(paid_prices(options))


def highest_price(options: Column) -> Column:
    return array_max(paid_prices(options))


def paid_option_count(options: Column) -> Column:
    return coalesce(array_size(paid_prices(options)), lit(0)).cast("bigint")


def has_discount_option(options: Column, marker: str = DISCOUNT_MARKER) -> Column:
    """Check whether any option has a discount type, regardless of price. Never returns null."""
    return exists(
        options["type"], lambda price_type: price_type.contains(marker)
    ).eqNullSafe(True)


def price_band(price: Column, bands: Mapping[int, str] = PRICE_BANDS) -> Column:
    """Return the label of the highest band whose lower bound is at most `price`."""
    band_cases = (
        when(price >= lower_bound, bands[lower_bound])
        for lower_bound in sorted(bands, reverse=True)
    )
    return coalesce(*band_cases, lit(UNKNOWN_PRICE_LABEL))


def discount_metrics(marker: str = DISCOUNT_MARKER) -> dict[str, Column]:
    """Compute a paid price row's corrected list price and discount flag, amount and rate with exact arithmetic.

    Non-discount price types get a zero discount regardless of the source values. Rows with a null
    type name use the discount calculation but are not flagged as discounts.
    """
    sales_price = col("sales_price").cast("bigint")
    origin_price = col("origin_price").cast("bigint")
    rate = col("discount_rate")
    is_discount = col("price_type_name").contains(marker)

    # Discounted and paid shares of the list price, in basis points.
    discount_bps = when(rate > 0, (rate * 100).cast("bigint"))
    paid_bps = 10_000 - discount_bps
    markdown = when(origin_price > sales_price, origin_price - sales_price)

    def resolve_metric(
        undiscounted: Column | int, reported: Column, derived: Column
    ) -> Column:
        return when(~is_discount, undiscounted).otherwise(coalesce(reported, derived))

    list_price = resolve_metric(
        sales_price,
        when(origin_price > 0, origin_price),
        rounded_ratio(sales_price * 10_000, paid_bps),
    )
    discount_amount = resolve_metric(
        0, markdown, rounded_ratio(sales_price * discount_bps, paid_bps)
    )
    discount_pct = resolve_metric(
        0, when(rate > 0, rate), rounded_ratio(markdown * 100, origin_price, 1)
    )
    return {
        "origin_price_calc": list_price.cast("bigint"),
        "is_discount": is_discount.eqNullSafe(True),
        "discount_amount": discount_amount.cast("bigint"),
        "discount_rate_calc": discount_pct.cast(RATE),
    }


def impute_discount(
    sales_price: Column, origin_price: Column, rate: Column, fallback_rate: Column
) -> tuple[Column, Column]:
    """Return a crawled option's list price and rate, imputing the list price from the rate when the list price is 0.

    Unlike `discount_metrics`, this matches the feed's arithmetic: doubles with half-even rounding.
    """
    needs_imputation = (origin_price == 0) & (sales_price > 0)
    effective_rate = when(needs_imputation & (rate > 0), rate).when(
        needs_imputation & (fallback_rate > 0), fallback_rate
    )
    imputed_price = rint(try_divide(sales_price, 1 - effective_rate / 100)).try_cast(
        "int"
    )
    return when(effective_rate.isNull(), origin_price).otherwise(
        imputed_price
    ), coalesce(effective_rate, rate)


def encode_options(options: Column) -> Column:
    """Serialize an option array to JSON, keeping null fields."""
    return to_json(options, {"ignoreNullFields": "false"})


def decode_options(text: Column) -> Column:
    """Parse JSON into an option array, setting invalid fields to null. Return null if it is not a JSON array."""

    def parse_option(entry: Column) -> Column:
        option = struct(
            J.text(entry["name"], missing=None).alias("name"),
            J.amount(entry["price"]).alias("price"),
            J.text(entry["type"], missing=None).alias("type"),
            J.text(entry["seat_grade"], missing=None).alias("seat_grade"),
            J.amount(entry["origin_price"]).alias("origin_price"),
            J.percentage(entry["discount_rate"]).try_cast(RATE).alias("discount_rate"),
        )
        return when(entry.isNotNull(), option)

    field_names = PRICE_OPTIONS.elementType.names
    entries = transform(
        evaluate_once(J.parse_document(text), J.elements),
        lambda entry: J.members(entry, *field_names),
    )
    return transform(entries, parse_option)
