"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import SPARK_TYPES, assert_same_rows
from tests.samples import make_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa té".split()
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """finding statistics score key stays digest fingerprint ids size count words row first
    hash label rank block list _metadata _salt _tasks _hash""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words that vary with the seed."""
    rng = Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(num_words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "ÉCOLE İstanbul \u212a Straße\u00a0ΟΔΟΣ 東京 😀 a\x00b \x1c\x85 end_of-line\u2028",
    ),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (None, generate_text(8)),
    (None, None),
    (-(2**63), generate_text(6)),
    (2**63 - 1, "again " * 5_000),
    (9, LONG_TEXT),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a map with a dotted name."""
    extended_df = docs_df.select(
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*"
    )
    return extended_df.withColumn("a.map", F.create_map(F.lit("a"), F.lit(1)))


def collect_retained_rows(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the ``with_conflicting_columns`` columns; return IDs and texts."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(
        list(row[:-3]) == CONFLICTING_COLUMNS and row[-1] == {"a": 1} for row in rows
    )
    return [(row.doc_id, row.text) for row in rows]


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the columns returned by the SQL have the same types and rows in ``result_df``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual_df = result_df.select(*expected.columns)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert [dtype for _, dtype in actual_df.dtypes] == expected_types
        assert_same_rows(actual_df.collect(), expected.fetchall())
