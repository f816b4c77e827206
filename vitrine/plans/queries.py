"""Run jobs against a directory of input tables. Each job uses a scratch store, so the inputs are never modified."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitrine.defaults import AS_OF, PAGE_LIMIT, RETENTION_CUTOFF
from vitrine.load.batches import read_batch, read_pending_rows
from vitrine.load.loader import LoadPlan, Loader
from vitrine.load.log import build_load_report, get_pending_runs
from vitrine.models import reports, staging
from vitrine.operators.rows import union_by_name
from vitrine.plans import catalog, daily
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_STATS,
    LISTINGS,
    PRICES,
    RAW_TABLES,
    RUN_ORDER,
    RUNS,
    STATS,
)
from vitrine.sources.store import Store
from vitrine.sources.tables import read_table, read_tables


def _runs(spark: SparkSession, data_dir: str, status: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS).filter(col("status") == status)
