"""The load job: apply pending runs to a store, in order and exactly once.

A load commits the raw tables atomically with its load log entries. No matter when a job stops, a logged
run is therefore complete, and an unlogged run has made no visible changes.

A run that arrives after a newer one was loaded is late. It writes only the keys that no newer run has
written, and never changes whether a listing is active.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit

from vitrine.load import upserts
from vitrine.load.batches import Batch, filter_loadable_rows
from vitrine.load.log import (
    LOAD_LOG,
    RUN_OUTCOME,
    get_last_loaded_run,
    build_log_entries,
    get_pending_runs,
)
from vitrine.load.rewrites import WritePlanner
from vitrine.operators.rows import drop_missing_keys, union_by_name
from vitrine.quality.constraints import find_batch_violations
from vitrine.schemas import (
    BATCH_LISTINGS,
    BATCH_PRICES,
    BATCH_STATS,
    BIGINT,
    HISTORY,
    ID,
    INT,
    LISTINGS,
    PRICES,
    RAW_TABLES,
    STATS,
    STRING,
    TIMESTAMP,
    Table,
    struct_of,
)
from vitrine.session import run_concurrently
from vitrine.sources.store import Store, Write
from vitrine.sources.tables import literal_table

MAX_RUNS_PER_COMMIT = 100

LOAD_VIOLATIONS = Table(
    "load_faults",
    {
        "table_name": STRING,
        "run_id": BIGINT,
        "seq": BIGINT,
        ID: STRING,
        "column_name": STRING,
        "rule": STRING,
    },
)

_SCHEDULE_SCHEMA = struct_of(RUN_OUTCOME | {"run_no": INT, "next_run_ts": TIMESTAMP})


@dataclass(frozen=True)
class Loader:
    """Loads runs into `store`, calling `source` to get the batch for a list of run ids.

    `origin` identifies the source and its settings, so that a restart reuses only writes staged from
    the same input. `keep_unseen` skips the soft delete, for runs that are known to be incomplete.
    """

    store: Store
    source: Callable[[Sequence[int]], Batch]
    origin: str = "batch"
    keep_unseen: bool = False

    def load(self, runs: DataFrame, runs_per_commit: int = MAX_RUNS_PER_COMMIT) -> None:
        """Load the `runs` that are not yet in the store's load log."""
        while pending_runs := get_pending_runs(self.store, runs, runs_per_commit):
            LoadPlan(self, pending_runs).commit()


class LoadPlan:
    """The plan for loading consecutive runs in one commit. Building it does not modify the store.

    If any of the runs are late, the plan covers only the late runs.
    """

    def __init__(self, loader: Loader, runs: Sequence[Row]):
        self._store = loader.store
        latest = get_last_loaded_run(self._store)
        late_runs = [
            run
            for run in runs
            if latest and (run.run_ts, run.run_id) < (latest.run_ts, latest.run_id)
        ]
        runs, self._is_late = late_runs or runs, bool(late_runs)
        self._keep_unseen = loader.keep_unseen or self._is_late

        run_ids = [run.run_id for run in runs]
        self._batch = loader.source(run_ids)
        self._stored = self._store.read(LISTINGS)
        self._rewriter = WritePlanner(self._store)

        entries = _schedule_runs(
            runs, self._batch, "late" if self._is_late else "loaded"
        )
        self._accepted = [entry for entry in entries if entry["outcome"] != "refused"]
        # Small enough to broadcast: one narrow row per run in this commit.
        self._runs = broadcast(
            literal_table(self._store.spark, entries, _SCHEDULE_SCHEMA)
        )
        self._loaded_runs = self._runs.filter("outcome != 'refused'")
        self._rows = {
            table: filter_loadable_rows(df, self._loaded_runs)
            for table, df in self._batch.parts().items()
        }

        inputs = repr(
            [run_ids, [table.name for table in self._rows], self._keep_unseen]
        )
        self.label = (
            f"{loader.origin}-{hashlib.sha256(inputs.encode()).hexdigest()[:12]}"
        )

    def commit(self) -> None:
        self._store.commit(self.writes(), self.label)
        self._rewriter.release()

    def stage(self, tables: Sequence[Table]) -> None:
        """Write the given raw tables without making them visible. A commit of the same runs reuses these writes."""
        self._store.stage(
            run_concurrently(self._store.spark, self._merges(tables)), self.label
        )
        self._rewriter.release()

    def writes(self) -> list[Write]:
        """Plan the writes for the raw tables covered by the batch, the constraint violations and the load log."""
        return run_concurrently(
            self._store.spark, [*self._merges(RAW_TABLES), self._faults, self._log]
        )

    def _merges(self, tables: Sequence[Table]) -> list[Callable[[], Write]]:
        """Return callables that plan the writes for the given raw tables, reusing any already staged write."""
        merges = {
            LISTINGS: (BATCH_LISTINGS, self._listings),
            PRICES: (BATCH_PRICES, self._prices),
            STATS: (BATCH_STATS, partial(self._snapshots, STATS)),
            HISTORY: (BATCH_LISTINGS, partial(self._snapshots, HISTORY)),
        }

        def plan_write(table: Table) -> Write:
            batch_table, merge = merges[table]
            return self._store.finished_write(table.traced, self.label) or merge(
                self._rows[batch_table]
            )

        return [
            partial(plan_write, table)
            for table in tables
            if self._accepted and merges[table][0] in self._rows
        ]

    def _listings(self, rows: DataFrame) -> Write:
        if self._is_late:
            return self._rewriter.merge(
                LISTINGS, upserts.build_late_listing_changes(self._stored, rows)
            )
        changes = upserts.build_listing_changes(self._stored, rows)
        if self._keep_unseen:
            return self._rewriter.merge(LISTINGS, changes)
        # A stored row without a change is in none of the runs, so it is missing as of the first run. An upserted
        # record is in no later run, so it is missing as of the next run. Neither case needs another join.
        first_run_ts = lit(self._accepted[0]["run_ts"].isoformat()).cast(TIMESTAMP)
        return self._rewriter.merge(
            LISTINGS,
            upserts.deactivate(changes, col("next_run_ts")),
            missed_at=first_run_ts,
        )

    def _prices(self, rows: DataFrame) -> Write:
        # The price stream may have written newer rows, even when the runs are on time.
        return self._rewriter.merge(PRICES, upserts.build_child_changes(rows, PRICES))

    def _snapshots(self, table: Table, rows: DataFrame) -> Write:
        plan_write = (
            self._rewriter.merge if self._is_late else self._rewriter.overwrite_days
        )
        return plan_write(
            table,
            upserts.build_child_changes(rows, table),
            {run["as_of"] for run in self._accepted},
        )

    def _faults(self) -> Write:
        return Write(
            LOAD_VIOLATIONS,
            find_batch_violations(self._batch, self._stored, self._loaded_runs),
            "append",
        )

    def _log(self) -> Write:
        counts_by_run_no = upserts.count_deactivations(
            self._stored, self._rows[BATCH_LISTINGS]
        )
        deactivations = counts_by_run_no.join(self._runs, "run_no").select(
            "run_id", "deactivated"
        )
        entries = build_log_entries(
            self._runs,
            self._rows,
            deactivations.limit(0) if self._keep_unseen else deactivations,
        )
        return Write(LOAD_LOG, union_by_name([self._store.read(LOAD_LOG), entries]))


def _schedule_runs(runs: Sequence[Row], batch: Batch, outcome: str) -> list[dict]:
    """Assign each accepted run the `outcome`, its run number and the timestamp of the next accepted run.

    A run without listings is refused, since it would deactivate every listing.
    """
    nonempty_run_ids = {
        row.run_id
        for row in drop_missing_keys(batch.listings, ID)
        .select("run_id")
        .distinct()
        .collect()
    }
    entries = [
        {
            **run.asDict(),
            "outcome": outcome if run.run_id in nonempty_run_ids else "refused",
        }
        for run in runs
    ]
    accepted = [entry for entry in entries if entry["outcome"] == outcome]
    for run_no, (entry, next_entry) in enumerate(
        zip_longest(accepted, accepted[1:]), start=1
    ):
        entry.update(run_no=run_no, next_run_ts=next_entry and next_entry["run_ts"])
    return entries
