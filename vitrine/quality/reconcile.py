"""Reconciliation of merge side effects: withdrawn prices, missing coordinates and overwritten values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from vitrine.functions.dates import iso_date
from vitrine.functions.prices import lowest_price
from vitrine.models.staging import active_listings
from vitrine.operators.joins import skew_join, null_safe_join
from vitrine.operators.ranking import top_k_per_group
from vitrine.operators.rows import keep_last, union_by_name
from vitrine.schemas import ID, RUN_ORDER

TRACKED_COLUMNS = ("title", "venue", "location", "category", "start_date", "end_date")

# Maps price table columns to the corresponding fields of a `prices_raw` entry.
_OPTION_FIELDS = {
    "seat_grade_name": "seat_grade",
    "price_grade_name": "name",
    "price_type_name": "type",
    "sales_price": "price",
}


def find_withdrawn_prices(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Find active listings with paid options no longer on sale, and flag whether these understate the lowest price."""
    active = active_listings(listings).filter("prices_raw IS NOT NULL")
    join_keys = [ID, *_OPTION_FIELDS]
    option_columns = (
        col("entry")[field].alias(name) for name, field in _OPTION_FIELDS.items()
    )
    on_sale = (
        active.select(ID, explode("prices_raw").alias("entry"))
        .select(ID, *option_columns)
        .distinct()
    )
    paid_counts = prices.filter("sales_price > 0").groupBy(*join_keys).count()
    price_summary = (
        null_safe_join(
            paid_counts, on_sale.withColumn("on_sale", lit(True)), join_keys, "left"
        )
        .groupBy(ID)
        .agg(
            F.sum("count").alias("paid_rows"),
            F.sum(when(col("on_sale").isNull(), col("count"))).alias("withdrawn_rows"),
            F.min("sales_price").alias("table_min"),
        )
    )
    lowest_prices = active.select(
        ID, lowest_price(col("prices_raw")).alias("current_min")
    )
    is_understated = (col("table_min") < col("current_min")).eqNullSafe(True)
    return (
        price_summary.filter("withdrawn_rows > 0")
        .join(lowest_prices, ID)
        .withColumn("understated", is_understated)
    )


def backfill_coordinates(listings: DataFrame) -> DataFrame:
    """Backfill missing coordinates from the latest geocoded listing at the same venue, recorded in `source_id`."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    geocoded = listings.filter(has_coordinates)
    latest = top_k_per_group(
        geocoded.filter("venue != ''"),
        ["venue"],
        [desc_nulls_last("crawled_at"), ID],
        1,
    )
    venue_lookup = latest.select(
        "venue", struct(ID, "latitude", "longitude").alias("donor")
    )
    fill_exprs = {
        name: coalesce(f"donor.{name}", name) for name in ("latitude", "longitude")
    }
    joined = skew_join(
        listings.filter(~has_coordinates),
        venue_lookup,
        ["venue"],
        "left",
        spread_by=[ID],
    )
    return union_by_name(
        [
            geocoded,
            joined.withColumns(fill_exprs | {"source_id": col("donor")[ID]}).drop(
                "donor"
            ),
        ]
    )


def build_listing_change_log(
    stored_listings: DataFrame, pending_listings: DataFrame
) -> DataFrame:
    """Return one row per run, listing and tracked column changed by the pending listings."""
    updates = keep_last(
        pending_listings.select(ID, *RUN_ORDER, "seq", *TRACKED_COLUMNS),
        [ID, *RUN_ORDER],
        ["seq"],
    )
    updates = updates.withColumns(
        {name: iso_date(col(name)) for name in ("start_date", "end_date")}
    )
    values = array(*(col(name).cast("string") for name in TRACKED_COLUMNS))
    versions = union_by_name(
        [stored_listings.select(ID, *TRACKED_COLUMNS), updates]
    ).withColumn("new_value", values)

    # The stored version has null run columns, so it sorts first.
    transitions = versions.withColumns(
        {
            "old_value": lag("new_value").over(
                Window.partitionBy(ID).orderBy(*RUN_ORDER)
            ),
            "column_name": lit(list(TRACKED_COLUMNS)),
        }
    )
    unpivoted = inline(arrays_zip("column_name", "old_value", "new_value"))
    return transitions.select("run_id", ID, unpivoted).filter(
        "old_value IS DISTINCT FROM new_value"
    )
