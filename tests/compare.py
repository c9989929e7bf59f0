"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from playmart.sources.folders import LOG_LINES, LOG_PATHS, SONG_FILES
from playmart.star.model import Star
from playmart.storage.warehouse import Snapshot
from playmart.tables import STAGING_TABLES, STAR_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(folder: str | Path, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a data folder with DuckDB and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in (*STAGING_TABLES, LOG_LINES, SONG_FILES, LOG_PATHS):
            path = Path(folder) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first, then NaN. Compare float columns last, as rounding may differ."""

    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)

    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: sorted(
            (i in float_indices, i, sort_key(value)) for i, value in enumerate(row)
        ),
    )


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that schema and rows match the SQL. Songplay IDs it omits must be unique and positive."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    dtypes, rows = result_df.dtypes, result_df.collect()
    if dtypes[0] == ("songplay_id", "bigint") and expected_dtypes[0] != dtypes[0]:
        ids = [row[0] for row in rows]
        assert len(set(ids)) == len(ids) and all(play_id > 0 for play_id in ids)
        dtypes, rows = dtypes[1:], [row[1:] for row in rows]
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)


def assert_star_matches_rebuild(snapshot: Snapshot) -> None:
    """Assert that the stored star schema matches a rebuild from staging, ignoring songplay IDs."""
    rebuilt = Star.from_staging(*map(snapshot.read, STAGING_TABLES))
    for table in STAR_TABLES:
        columns = [name for name in table.columns if name != "songplay_id"]
        assert collect_sorted_rows(
            snapshot.read(table), *columns
        ) == collect_sorted_rows(rebuilt.table(table), *columns)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
