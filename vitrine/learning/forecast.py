"""Weekly rank forecasting and backtesting.

Ranks follow slow cycles, so recent changes predict future ones. A single linear model for all listings
predicts the change in log rank over the horizon from the current log rank and its changes over several lags.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from vitrine.analytics.dimensions import snapshot_window
from vitrine.functions.dates import date_literal
from vitrine.schemas import DAY, ID
from vitrine.sources.scratch import checkpoint

HORIZON_DAYS = 7
LAG_DAYS = (1, 3, 7, 14)

# Ridge penalty, in training examples: shrinks towards the mean drift on small samples and is negligible on large ones.
_L2_PENALTY = 1.0

_MAX_RANK = float(2**31 - 1)


def _build_examples(history: DataFrame, cutoff: date) -> DataFrame:
    """Build features (`signals`) for each ranked snapshot up to the cutoff, with a `label` if known by then.

    Each lag feature uses the earliest snapshot in its window, so missing days need no imputation.
    """
    snapshots = history.filter(
        (col(DAY) <= date_literal(cutoff)) & (col("week_rank") > 0)
    )
    log_rank = col("level")
    lag_diffs = (
        log_rank - first(log_rank).over(snapshot_window().rangeBetween(-lag, 0))
        for lag in LAG_DAYS
    )
    future_log_rank = first(log_rank).over(
        snapshot_window().rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
    )
    return snapshots.withColumn("level", log("week_rank")).select(
        ID,
        DAY,
        "week_rank",
        array(log_rank, *lag_diffs).alias("signals"),
        (future_log_rank - log_rank).alias("label"),
    )


def forecast_week_rank(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the forecast and actual rank one week ahead for each listing ranked on the cutoff date.

    Falls back to a no-change forecast only when there are no labeled training examples.
    """
    is_labeled = col("label").isNotNull()
    is_cutoff_date = col(DAY) == date_literal(cutoff)
    examples = checkpoint(
        _build_examples(history, cutoff).filter(is_labeled | is_cutoff_date)
    )
    examples = examples.withColumn("features", array_to_vector(col("signals")))
    train_df = examples.filter(is_labeled)
    inference_df = examples.filter(is_cutoff_date)
    if train_count := train_df.count():
        predictions = (
            LinearRegression(solver="normal", regParam=_L2_PENALTY / train_count)
            .fit(train_df)
            .transform(inference_df)
        )
    else:
        predictions = inference_df.withColumn("prediction", lit(0.0))

    forecast_rank = least(
        greatest(col("week_rank") * exp("prediction"), lit(1.0)), lit(_MAX_RANK)
    )
    actuals = history.filter(col(DAY) == date_literal(cutoff + timedelta(HORIZON_DAYS)))
    forecasts = predictions.select(
        ID, col("week_rank").alias("cutoff_rank"), forecast_rank.alias("forecast_rank")
    )
    return forecasts.join(
        actuals.select(ID, col("week_rank").alias("actual_rank")), ID, "left"
    )


def backtest(forecasts: DataFrame) -> DataFrame:
    """Compare the mean absolute log error of the forecasts against a no-change baseline."""
    rank_columns = {"forecast_error": "forecast_rank", "baseline_error": "cutoff_rank"}
    mean_errors = (
        avg(F.abs(log(col(rank) / col("actual_rank")))).alias(name)
        for name, rank in rank_columns.items()
    )
    metrics = forecasts.filter("actual_rank > 0").agg(
        count("*").alias("listing_count"), *mean_errors
    )
    return metrics.withColumn(
        "error_ratio", try_divide("forecast_error", "baseline_error")
    )
