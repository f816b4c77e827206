"""Count overlapping date intervals without exploding them into one row per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lead, posexplode


def period_changes(
    periods: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return one row per key and `day` on which a period starts or ends. Both bounds are inclusive.

    `running` counts the periods active on that day, and `remaining` counts those active strictly between
    it and `next_day`. Periods with a null bound, or that end before they start, are ignored. Events are
    aggregated by day before the window, so even a hot key has only one row per day.
    """
    events = periods.filter(col(start_col) <= col(end_col)).select(
        key, posexplode(array(start_col, end_col)).alias("end", "day")
    )
    daily_counts = events.groupBy(key, "day").agg(
        count_if(col("end") == 0).alias("opened"),
        count_if(col("end") == 1).alias("closed"),
    )
    window = Window.partitionBy(key).orderBy("day")
    remaining = F.sum(col("opened") - col("closed")).over(window)
    running_totals = daily_counts.withColumns(
        {"remaining": remaining, "next_day": lead("day").over(window)}
    )
    return running_totals.withColumn("running", col("remaining") + col("closed"))
