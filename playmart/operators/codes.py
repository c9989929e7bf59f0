"""Dictionary-encode long, frequently repeated strings to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import filter_not_null, unique_column_name
from playmart.storage.scratch import materialize

# Size limit for the broadcast dictionary. On-disk size is misleading, as these strings compress well.
MAX_BOOK_BYTES = 16 * 1024 * 1024
_BYTES_PER_ENTRY = 48


class DictionaryEncoder:
    """Map each distinct string in the given ``columns`` of ``rows`` to a short code.

    If the dictionary is too large to broadcast, encoding and decoding are no-ops.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        values = filter_not_null(
            rows.select(F.explode(F.array(*columns)).alias("text")), "text"
        ).distinct()
        code = F.conv(F.monotonically_increasing_id().cast("string"), 10, 36)
        self._book = materialize(values.withColumn("code", code))
        size_bytes = (
            self._book.agg(F.sum(F.octet_length("text") + _BYTES_PER_ENTRY)).first()[0]
            or 0
        )
        self._columns = columns if size_bytes <= MAX_BOOK_BYTES else ()

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace strings with codes in any subset of the rows used to build the dictionary."""
        return self._translate(rows, "text", "code")

    def decode(self, rows: DataFrame) -> DataFrame:
        return self._translate(rows, "code", "text")

    def _translate(
        self, rows: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        column_order = rows.columns
        mapped_col = unique_column_name(rows, "_found")
        for name in self._columns:
            mapping = F.broadcast(
                self._book.select(source_col, target_col).toDF(name, mapped_col)
            )
            rows = (
                rows.join(mapping, name, "left")
                .withColumn(name, F.col(mapped_col))
                .select(*column_order)
            )
        return rows
