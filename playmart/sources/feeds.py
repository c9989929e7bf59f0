"""Feed definitions that map each source's JSON fields to its staging table columns."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.storage import files
from playmart.tables import (
    REJECTED_LOGS,
    REJECTED_SONGS,
    STAGE_LOGS,
    STAGE_SONGS,
    Table,
)

# A JSON path is a field (.name, ['name'] or ["name"]) followed by any nested fields or [0] indexes.
_FIELD_PATTERN = r"""(?:\.([^.\[\]*]+)|\['([^']*)'\]|\["([^"]*)"\])"""
_JSON_PATH_PATTERN = re.compile(
    rf"\${_FIELD_PATTERN}((?:{_FIELD_PATTERN}|\[[0-9]+\])*)"
)


def split_json_path(path: str) -> tuple[str, str]:
    """Split a JSON path into top-level field and subpath: ``$.a.b[0]`` gives ``a``, ``.b[0]``."""
    match = _JSON_PATH_PATTERN.fullmatch(path)
    if match is None:
        raise ValueError(f"{path!r} is not a JSON path to a single value of an object")
    return match[1] or match[2] or match[3] or "", match[4]


@dataclass(frozen=True)
class Feed:
    """A source of JSON records.

    Attributes:
        table: Staging table for valid records.
        quarantine: Quarantine table for invalid records.
        paths: One case-sensitive JSON path for each column of ``table``, in column order.
    """

    name: str
    table: Table
    quarantine: Table
    paths: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.table.fields):
            raise ValueError(
                f"{self.table.name} has {len(self.table.fields)} columns,"
                f" but {len(self.paths)} JSON paths were given"
            )
        for path in self.paths:
            split_json_path(path)

    @classmethod
    def by_name(cls, name: str, table: Table, quarantine: Table) -> Feed:
        """Create a feed that maps each column to the top-level JSON field of the same name."""
        return cls(
            name, table, quarantine, tuple(f"$['{column}']" for column in table.columns)
        )

    @property
    def mapped_fields(self) -> list[str]:
        """The top-level JSON fields referenced by ``paths``."""
        return sorted({split_json_path(path)[0] for path in self.paths})


SONG_FEED = Feed.by_name("songs", STAGE_SONGS, REJECTED_SONGS)


def log_feed(paths: Sequence[str]) -> Feed:
    """Create the event log feed, mapping ``paths`` to the ``stage_logs`` columns by position."""
    return Feed("logs", STAGE_LOGS, REJECTED_LOGS, tuple(paths))


def read_jsonpaths_file(spark: SparkSession, path: str) -> list[str]:
    """Read the paths from a file of the form ``{"jsonpaths": ["$['artist']", "$.auth", ...]}``."""
    document = json.loads(files.read_text(spark, path))
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(paths, list) or not all(
        isinstance(entry, str) for entry in paths
    ):
        raise ValueError(f'{path} holds no "jsonpaths" list of strings')
    return paths
