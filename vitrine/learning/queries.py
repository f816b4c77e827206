"""Entry points that run each machine learning model on a directory of raw tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.defaults import FORECAST_CUTOFF
from vitrine.learning import attributes, audiences, forecast, themes
from vitrine.schemas import HISTORY, LISTINGS, STATS
from vitrine.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active listing, find five others with a similar audience."""
    return audiences.similar_audiences(*read_tables(spark, data_dir, LISTINGS, STATS))


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to one of four k-means audience segments."""
    return audiences.audience_segments(read_table(spark, data_dir, STATS))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active listing's category from its text."""
    return attributes.predict_category(read_table(spark, data_dir, LISTINGS))


def estimate_entry_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active listing's entry price."""
    return attributes.estimate_entry_price(read_table(spark, data_dir, LISTINGS))


def forecast_week_rank(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast ranks one week ahead. Backtest metrics are logged and registered as the temp view `rank_backtest`."""
    forecasts = forecast.forecast_week_rank(
        read_table(spark, data_dir, HISTORY), cutoff
    )
    metrics = forecast.backtest(forecasts)
    metrics.createOrReplaceTempView("rank_backtest")
    log.info("rank forecast from %s: %s", cutoff, metrics.first().asDict())
    return forecasts


def backtest_rank_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Compare the rank forecast error against a no-change baseline."""
    return forecast.backtest(
        forecast.forecast_week_rank(read_table(spark, data_dir, HISTORY), cutoff)
    )


def seasonal_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from titles and notices and report their popularity by season."""
    return themes.seasonal_themes(*read_tables(spark, data_dir, LISTINGS, HISTORY))
