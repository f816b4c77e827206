"""Test the outputs that jobs write to a store, invoking the jobs as a scheduler would."""

import json

import pytest

from tests.support import to_sorted_tuples
from vitrine.functions.prices import encode_options
from vitrine.load.batches import read_batch
from vitrine.quality import constraints, reconcile
from vitrine.quality.data_tests import TEST_FAILURES
from vitrine.schemas import BATCH_STATS, LISTINGS, RAW_TABLES
from vitrine.sources.tables import read_table


@pytest.fixture
def raw(spark, messy_dir):
    return {table: read_table(spark, messy_dir, table) for table in RAW_TABLES}


def test_every_batch_row_is_accepted_or_quarantined(spark, store, messy_dir):
    batch = read_batch(spark, messy_dir)
    invalid_keys = set(
        to_sorted_tuples(
            constraints.quarantine_invalid_rows(store, batch), "table_name", "seq"
        )
    )
    for table, df in batch.parts().items():
        seq_numbers = [row.seq for row in df.select("seq").collect()]
        expected = [
            (seq, "quarantined" if (table.name, seq) in invalid_keys else "accepted")
            for seq in seq_numbers
        ]
        assert sorted(
            to_sorted_tuples(
                store.read(store.table(f"screened_{table.name}")), "seq", "verdict"
            )
        ) == sorted(expected)


def test_coordinate_backfill_preserves_other_columns(raw):
    other_cols = raw[LISTINGS].drop("latitude", "longitude").columns
    assert to_sorted_tuples(
        reconcile.backfill_coordinates(raw[LISTINGS]), *other_cols
    ) == to_sorted_tuples(raw[LISTINGS], *other_cols)
