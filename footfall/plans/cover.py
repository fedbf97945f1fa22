"""Range covers: decompose a label range into a few coarse cells, with finer cells at the edges.

A cover is plain arithmetic on cell numbers. The same expressions work for a column of ranges and
for a single literal range, which Catalyst folds into constants that prune the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    concat,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from footfall.functions.clock import HOUR, epoch_seconds
from footfall.functions.labels import (
    NEAREST,
    Grain,
    Labelling,
    first_of_month,
    month_of_day,
)


@dataclass(frozen=True)
class CellRange:
    """A half-open range [`first`, `stop`) of cell numbers; empty unless `first < stop`."""

    first: Column
    stop: Column

    @classmethod
    def of_labels(cls, start: Column, end: Column, seconds: Column | int) -> CellRange:
        """Build the range of labels, spaced `seconds` apart, from `start` to `end` inclusive."""
        return cls(
            ceil(epoch_seconds(start) / seconds),
            floor(epoch_seconds(end) / seconds) + 1,
        )

    def numbers(self) -> Column:
        """Return the range's cell numbers as an array."""
        cells = sequence(self.first, self.stop - 1)
        return when(self.first < self.stop, cells).otherwise(array())

    def within(self, bounds: CellRange) -> CellRange:
        """Return the intersection of this range and `bounds`."""
        return CellRange(
            greatest(self.first, bounds.first), least(self.stop, bounds.stop)
        )

    def edges(self, inner_first: Column, inner_stop: Column) -> list[CellRange]:
        """Return the subranges before and after an inner range, which may be empty or reversed."""
        return [
            CellRange(self.first, least(self.stop, inner_first)),
            CellRange(greatest(inner_first, inner_stop), self.stop),
        ]


def calendar_runs(
    start: Column, end: Column, labelling: Labelling = NEAREST
) -> list[tuple[Grain, CellRange]]:
    """Cover each hour label of a range exactly once with the fewest month, day and hour cells."""
    shift = labelling.day_shift_hours
    hours = CellRange.of_labels(start, end, HOUR)
    days = CellRange(ceil((hours.first + shift) / 24), floor((hours.stop + shift) / 24))
    months = CellRange(month_of_day(days.first - 1) + 1, month_of_day(days.stop))
    edge_days = days.edges(_first_day(months.first), _first_day(months.stop))
    edge_hours = hours.edges(days.first * 24 - shift, days.stop * 24 - shift)
    return [
        (Grain.MONTHLY, months),
        *((Grain.DAILY, cells) for cells in edge_days),
        *((Grain.HOURLY, cells) for cells in edge_hours),
    ]


def aligned_blocks(cells: CellRange, widths: Sequence[int]) -> Column:
    """Decompose a range into a minimal array of (width, block) pairs.

    Block `b` of width `w` covers the `w` cells starting at `b * w`. `widths` must start at 1, and
    each width must be a multiple of the previous one.
    """
    levels = []
    for width, next_width in pairwise(widths):
        factor = next_width // width
        inner = CellRange(
            ceil(cells.first / next_width), floor(cells.stop / next_width)
        )
        outer = CellRange(ceil(cells.first / width), floor(cells.stop / width))
        levels += [
            (width, edge)
            for edge in outer.edges(inner.first * factor, inner.stop * factor)
        ]
    widest = widths[-1]
    levels.append(
        (widest, CellRange(ceil(cells.first / widest), floor(cells.stop / widest)))
    )
    return concat(*(_blocks(width, blocks) for width, blocks in levels))


def _blocks(width: int, blocks: CellRange) -> Column:
    return transform(
        blocks.numbers(),
        lambda block: struct(lit(width).alias("width"), block.alias("block")),
    )


def _first_day(month: Column) -> Column:
    return unix_date(first_of_month(month)).cast("bigint")
