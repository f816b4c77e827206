"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df
from vitrine.statements import build_statement

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Column names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row_key words shingles shingle position index window start end key keys doc version count spans stratum
    fingerprint component_id quality toxic grade item_id n_words license kept score row
    secrets language toxicity pieces repeats
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random three-syllable words. Texts from different seeds share no sequence of several words."""
    choices = random.Random(seed).choices
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join("".join(choices(syllables, k=3)) for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, short, non-ASCII and very long texts, plus null/duplicate IDs and rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "Word"),
        (905, "Ünï 😀 전시회 İ \x00 ▁ <s>"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 20_000),
        (908, generate_text(908, 60)),
        (908, generate_text(908, 60)),
        (909, generate_text(909, 60)),
        (909, generate_text(910, 60)),
        (None, generate_text(911, 60)),
        (None, generate_text(908, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (`doc_id`, `text`) or (`doc_id`, `text`, `lang`) tuples."""
    return create_df(spark, "doc_id bigint, text string, lang string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], lit("extra"))
    )


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are empty; omitted trailing values are null."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in _SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_statement(query_name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
