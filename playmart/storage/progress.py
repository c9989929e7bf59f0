"""Locate streaming checkpoints, and reset them when a job replaces a stream's target table."""

from __future__ import annotations

import uuid

from playmart.storage.warehouse import Draft, Snapshot
from playmart.tables import Table

# Metadata-only table that stores a checkpoint suffix for each table whose stream was reset.
_RESTARTS = Table("stream_restarts", ())


def checkpoint_path(snapshot: Snapshot, table: Table) -> str:
    """Return the checkpoint location of the stream that writes to ``table``."""
    suffix = snapshot.note(_RESTARTS, table.name, "")
    return snapshot.warehouse.path(f"checkpoints/{table.name}{suffix}")


def reset_checkpoints(draft: Draft, *tables: Table) -> None:
    """Reset checkpoints so the streams that write to ``tables`` reprocess all their input."""
    for table in tables:
        draft.set_note(_RESTARTS, table.name, f"-{uuid.uuid4().hex}")
        draft.forget_notes(table, "stream_id", "last_batch")
