"""Check that queries with a SQL equivalent return the same rows as that SQL."""

import pytest

from tests.support import run_sql
from vitrine.queries import all_queries
from vitrine.statements import has_statement, build_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
EMPTY_INPUT_QUERIES = ["store_counts"]
CASES = [
    (dataset, name) for dataset in ("sample", "messy") for name in QUERIES_WITH_SQL
]
CASES += [("empty", name) for name in EMPTY_INPUT_QUERIES]


@pytest.mark.parametrize(
    ("name", "identity"),
    [
        ("batch_region_counts", ["run_id", "location"]),
    ],
)
def test_row_order_matches_sql(spark, messy_dir, name, identity):
    columns, rows = run_sql(build_statement(name), messy_dir)
    expected = [[row[columns.index(column)] for column in identity] for row in rows]
    assert [
        [row[column] for column in identity]
        for row in QUERIES[name](spark, messy_dir).collect()
    ] == expected
