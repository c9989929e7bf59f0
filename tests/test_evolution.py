"""Schema evolution: later loads populate new log columns without rewriting staged data."""

import pytest

from playmart.plans.compaction import compact_tables
from playmart.plans.evolution import add_log_columns, parse_columns
from playmart.plans.queries import NEW_LOG_COLUMNS
from playmart.plans.refresh import apply_deliveries, rebuild, reset
from playmart.plans.removals import erase_user
from playmart.plans.staging import load_staging, with_origin
from playmart.sources.feeds import SONG_FEED
from playmart.storage.catalog import Namespaces, register_tables
from playmart.tables import REJECTED_LOGS, STAGE_LOGS
from tests.compare import collect_sorted_rows
from tests.samples import LOG_FEED, make_raw_df

ADDED_COLUMNS = ["client_build", "first_tag", "offline"]


def evolve_schema(warehouse, columns=NEW_LOG_COLUMNS):
    draft = warehouse.draft()
    add_log_columns(draft, parse_columns(columns))
    return draft.publish()


def test_added_columns_parse_valid_values_and_reject_invalid_ones(spark, warehouse):
    evolve_schema(warehouse)
    valid_lines = [
        '{"ts": 1, "client": {"build": 7.0}, "tags": ["a", "b"], "offline": true}',
        '{"ts": 2, "client": {"build": "8"}, "tags": [5], "offline": false}',
        '{"ts": 3, "client": [1], "tags": [], "offline": null}',
        '{"ts": 4, "client": {"build": null}, "tags": "a"}',
    ]
    # Synthetic values that don't fit the column types.
    invalid_lines = [
        '{"offline": "true"}',
        '{"offline": 1}',
        '{"offline": "null"}',
        '{"tags": [[]]}',
    ]
    invalid_lines += ['{"client": {"build": 1.5}}', f'{{"tags": ["{"é" * 128}"]}}']
    snapshot = load_staging(
        warehouse, LOG_FEED, make_raw_df(spark, valid_lines + invalid_lines)
    )
    assert collect_sorted_rows(snapshot.read(STAGE_LOGS), "ts", *ADDED_COLUMNS) == [
        (1, 7, "a", True),
        (2, 8, "5", False),
        (3, None, None, None),
        (4, None, None, None),
    ]
    assert collect_sorted_rows(snapshot.read(REJECTED_LOGS), "raw_text") == sorted(
        zip(invalid_lines)
    )


def test_evolved_schema_persists_across_jobs_until_reset(spark, warehouse):
    old_line = '{"ts": 1, "userId": 1}'
    new_line = '{"ts": 2, "userId": 2, "offline": true}'
    records = {
        LOG_FEED: make_raw_df(spark, [old_line]),
        SONG_FEED: make_raw_df(spark, []),
    }
    before = rebuild(warehouse, records)
    assert evolve_schema(warehouse).paths(STAGE_LOGS) == before.paths(STAGE_LOGS)
    evolve_schema(warehouse)
    for _ in range(2):
        apply_deliveries(
            warehouse,
            {LOG_FEED: make_raw_df(spark, [old_line, new_line], "next/a.json")},
        )
    namespaces = Namespaces.unique()
    register_tables(compact_tables(warehouse, [with_origin(STAGE_LOGS)]), namespaces)
    registered_df = spark.table(namespaces.name_of(STAGE_LOGS))
    assert registered_df.columns == STAGE_LOGS.columns + ADDED_COLUMNS
    assert collect_sorted_rows(registered_df, "ts", "offline") == [(1, None), (2, True)]
    assert collect_sorted_rows(
        erase_user(warehouse, 1).read(STAGE_LOGS), "offline"
    ) == [(True,)]
    assert reset(warehouse, namespaces).read(STAGE_LOGS).columns == STAGE_LOGS.columns


@pytest.mark.parametrize(
    "columns",
    [
        "song int $.a",
        "offline int $.offline",
        "reason int $.a",
        "a date $.a",
        "a int $",
    ],
)
def test_rejects_name_conflicts_unknown_types_and_invalid_json_paths(
    warehouse, columns
):
    evolve_schema(warehouse)
    with pytest.raises(ValueError):
        evolve_schema(warehouse, columns)
