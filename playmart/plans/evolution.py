"""Schema evolution: add JSON fields as columns of the staged log without rewriting existing data."""

from __future__ import annotations

import re
from collections.abc import Mapping

from playmart.plans.staging import RESENT_LOGS
from playmart.sources.feeds import split_json_path
from playmart.storage.layout import PARTITION_COLUMN
from playmart.storage.warehouse import Draft
from playmart.tables import REJECTED_LOGS, STAGE_LOGS, Field

_TYPE_PATTERN = (
    r"string(?:\(([0-9]+)\))?|int|bigint|float|double|boolean|decimal\([0-9]+,[0-9]+\)"
)
_DECLARATION_PATTERN = re.compile(
    rf"\s*([a-z][a-z0-9_]*)\s+({_TYPE_PATTERN})\s+(\$.*?)\s*"
)
_RESERVED_COLUMNS = {
    *STAGE_LOGS.columns,
    *REJECTED_LOGS.columns,
    PARTITION_COLUMN,
    "fault",
    "folder",
    "is_object",
}


def parse_columns(text: str) -> dict[Field, str]:
    """Parse text like ``build int $.a.build; tag string(9) $.tag`` into fields and JSON paths."""
    columns = {}
    for declaration in text.split(";"):
        if (match := _DECLARATION_PATTERN.fullmatch(declaration)) is None:
            raise ValueError(
                f"{declaration!r} is not a column's name, type and JSON path"
            )
        name, sql_type, max_length, path = match.groups()
        columns[
            (
                Field(name, "string", int(max_length))
                if max_length
                else Field(name, sql_type)
            )
        ] = path
    return columns


def add_log_columns(draft: Draft, columns: Mapping[Field, str]) -> None:
    """Append columns to the log schema. Existing rows read as null; later loads populate them.

    Re-adding a column with the same type and path is a no-op. A reset or a full refresh restores
    the originally declared schema.
    """
    for field, path in columns.items():
        split_json_path(path)
        added_paths = draft.note(STAGE_LOGS, "added_paths", {})
        if (
            field in draft.declared(STAGE_LOGS).fields
            and added_paths.get(field.name) == path
        ):
            continue
        if field.name in _RESERVED_COLUMNS or field.name in added_paths:
            raise ValueError(f"the column name {field.name} is in use")
        draft.set_note(STAGE_LOGS, "added_paths", added_paths | {field.name: path})
        for table in (STAGE_LOGS, RESENT_LOGS):
            draft.add_column(table, field)
