"""The load log: one entry for every run that a store has processed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from vitrine.operators.rows import union_by_name
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    BIGINT,
    DATE,
    RUN_ORDER,
    STRING,
    TIMESTAMP,
    Table,
)
from vitrine.sources.store import Store

RUN_OUTCOME = {"run_id": BIGINT, "as_of": DATE, "run_ts": TIMESTAMP, "outcome": STRING}
_COUNT_COLUMNS = ("listings", "prices", "stats", "history", "deactivated")
_COUNT_COLUMNS_BY_TABLE = {
    BATCH_LISTINGS: ("listings", "history"),
    BATCH_PRICES: ("prices",),
    BATCH_STATS: ("stats",),
}

LOAD_LOG = Table(
    "load_log", RUN_OUTCOME | dict.fromkeys(_COUNT_COLUMNS, BIGINT), key=("run_id",)
)


def get_pending_runs(store: Store, runs: DataFrame, limit: int) -> list[Row]:
    """Return up to `limit` runs that are not in the log yet, oldest first."""
    return (
        runs.join(store.read(LOAD_LOG), "run_id", "left_anti")
        .orderBy(*RUN_ORDER)
        .take(limit)
    )


def get_last_loaded_run(store: Store) -> Row | None:
    return (
        store.read(LOAD_LOG)
        .filter("outcome = 'loaded'")
        .orderBy(*map(desc, RUN_ORDER))
        .first()
    )


def build_load_report(store: Store) -> DataFrame:
    """Return each run's outcome, with counts of the keys written per table and the listings deactivated."""
    return store.read(LOAD_LOG).drop("run_ts")


def build_log_entries(
    outcomes: DataFrame,
    rows_by_table: Mapping[Table, DataFrame],
    deactivations: DataFrame,
) -> DataFrame:
    """Build one log entry per run from the loaded rows and the (`run_id`, `deactivated`) counts."""
    count_dfs = [
        outcomes.withColumns(dict.fromkeys(_COUNT_COLUMNS, lit(0))),
        deactivations,
    ]
    for table, df in rows_by_table.items():
        keys = df.select(*table.key).distinct()
        count_dfs.append(
            keys.select(
                "run_id",
                *(lit(1).alias(name) for name in _COUNT_COLUMNS_BY_TABLE[table])
            )
        )
    totals = (
        union_by_name(count_dfs)
        .groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return totals.join(outcomes, "run_id").select(LOAD_LOG.columns)
