"""Alerts for when a listing's lowest price reaches a record low. Snapshots must arrive in date order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from vitrine.analytics.dimensions import preceding_snapshots_window
from vitrine.functions.numbers import rounded_ratio
from vitrine.functions.prices import lowest_price
from vitrine.operators.rows import union_by_name
from vitrine.schemas import DATE, DAY, HISTORY, ID, INT, SHARE, STRING, Table
from vitrine.sources.scratch import checkpoint
from vitrine.sources.store import Store, Write
from vitrine.streaming.runner import commit_each_batch, read_stream

PRICE_LOWS = Table("price_lows", {ID: STRING, DAY: DATE, "price": INT}, key=(ID,))
PRICE_ALERTS = Table(
    "price_alerts",
    {
        ID: STRING,
        DAY: DATE,
        "new_low": INT,
        "previous_low": INT,
        "previous_low_date": DATE,
        "drop_pct": SHARE,
    },
    key=(ID, DAY),
)


def find_record_lows(prices: DataFrame) -> DataFrame:
    """Return daily prices below all of a listing's earlier prices, with the prior low, if any, in `previous`."""
    previous_low = F.min(struct("price", DAY)).over(preceding_snapshots_window())
    return prices.withColumn("previous", previous_low).filter(
        "previous IS NULL OR price < previous.price"
    )


def _build_alerts(record_lows: DataFrame) -> DataFrame:
    previous_low = col("previous.price")
    price_drop = previous_low.cast("bigint") - col("price")
    return record_lows.filter("previous IS NOT NULL").select(
        ID,
        DAY,
        col("price").alias("new_low"),
        previous_low.alias("previous_low"),
        col("previous")[DAY].alias("previous_low_date"),
        rounded_ratio(price_drop * 100, previous_low, 1).cast(SHARE).alias("drop_pct"),
    )


def alert_on_new_lows(store: Store, landing_dir: str) -> None:
    """Append an alert for each new record low, keeping only the current low per listing as state."""
    snapshots = read_stream(store.spark, landing_dir, HISTORY)
    prices = snapshots.select(
        ID, DAY, lowest_price(col("prices_raw")).alias("price")
    ).filter("price IS NOT NULL")

    def process_batch(batch_df: DataFrame) -> list[Write]:
        record_lows = checkpoint(
            find_record_lows(union_by_name([store.read(PRICE_LOWS), batch_df]))
        )
        current_lows = record_lows.groupBy(ID).agg(
            F.max(DAY).alias(DAY), F.min("price").alias("price")
        )
        return [
            Write(PRICE_ALERTS, _build_alerts(record_lows), "append"),
            Write(PRICE_LOWS, current_lows),
        ]

    commit_each_batch(prices, store, "price_alerts", process_batch)
