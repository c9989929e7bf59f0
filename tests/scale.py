"""Context manager that forces small test inputs through the large-data code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from playmart.operators import joins, numbering, overlaps, sizes


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasts, treat 20 rows as a hot key, and shrink blocks and tiles."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_TASK", 20)
        patch.setattr(numbering, "ROWS_PER_BLOCK", 7)
        patch.setattr(overlaps, "TILE_SIZE", 4)
        patch.setattr(overlaps, "MASKED_ITEMS", 5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
