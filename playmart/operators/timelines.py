"""Window functions over groups that may be too long for one task.

``Window.partitionBy("user_id")`` sends all of a user's rows to one task, and a stuck client or a
shared account can be a large part of the log. A timeline cuts each group into slices of time, runs
the window inside every slice, and carries one summary row per slice across the cuts. With one row
per instant, a slice is no longer than its milliseconds, and the window over the summaries is no
longer than the calendar, however many events there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.times import HOUR_MS, period_number


@dataclass(frozen=True)
class Timeline:
    """Rows in time order within groups: one row per group and time, neither of them null.

    Attributes:
        group: The columns that form a group; none for one timeline over all rows.
        time: A column of epoch milliseconds.
    """

    group: Sequence[str]
    time: str
    slice_ms: int = HOUR_MS

    def with_next(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the non-null ``column`` of the group's next row; null for the last."""
        return self._with_adjacent(rows, column, name, F.lead, F.min_by)

    def with_previous(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the non-null ``column`` of the group's previous row; null for the first."""
        return self._with_adjacent(rows, column, name, F.lag, F.max_by)

    def with_running_total(
        self, rows: DataFrame, amount: Column, name: str
    ) -> DataFrame:
        """Add the sum of ``amount`` over the group's rows up to and including this one."""
        earlier_slices = F.sum("_summary").over(self._across) - F.col("_summary")
        both = self._combine(
            rows, F.sum(amount).over(self._inside), F.sum(amount), earlier_slices
        )
        return both.select(
            *rows.columns, (F.col("_inside") + F.col("_carried")).alias(name)
        )

    def _with_adjacent(
        self,
        rows: DataFrame,
        column: str,
        name: str,
        shift: Callable[[str], Column],
        at_edge: Callable[[str, str], Column],
    ) -> DataFrame:
        inside = shift(column).over(self._inside)
        carried = shift("_summary").over(self._across)
        both = self._combine(rows, inside, at_edge(column, self.time), carried)
        return both.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))

    def _combine(
        self, rows: DataFrame, inside: Column, summary: Column, carried: Column
    ) -> DataFrame:
        """Add ``_inside``, from the row's own slice, and ``_carried``, from the summaries."""
        keys = [*self.group, "_slice"]
        # A key that cannot be null gets no filter from the join, so both sides share their input.
        number = F.coalesce(period_number(F.col(self.time), self.slice_ms), F.lit(0))
        sliced = rows.withColumn("_slice", number)
        carries = (
            sliced.groupBy(*keys)
            .agg(summary.alias("_summary"))
            .select(*keys, carried.alias("_carried"))
        )
        return sliced.withColumn("_inside", inside).join(carries, keys)

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.group, "_slice").orderBy(self.time)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")
