"""Detect the date range a log covers, excluding outliers caused by incorrect clocks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Days separated from a log's main range by a longer gap, such as dates in 1970, are outliers.
MAX_OUTAGE_DAYS = 365


def split_day_ranges(days: Iterable[int], max_gap: int) -> list[range]:
    """Group day numbers into ranges, splitting at gaps of more than ``max_gap`` missing days."""
    ranges: list[range] = []
    for day in sorted(days):
        extends_last = ranges and day - ranges[-1].stop <= max_gap
        ranges.append(range(ranges.pop().start if extends_last else day, day + 1))
    return ranges


def find_main_day_range(
    event_counts: Mapping[int, int], max_gap: int = MAX_OUTAGE_DAYS
) -> range:
    """Return the range from ``split_day_ranges`` with the most events; ties go to the latest."""

    def sort_key(day_range: range) -> tuple[int, int]:
        return sum(event_counts.get(day, 0) for day in day_range), day_range.start

    return max(split_day_ranges(event_counts, max_gap), key=sort_key, default=range(0))
