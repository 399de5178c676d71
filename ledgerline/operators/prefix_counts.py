"""Exact quantiles of several columns and groupings from a few shared passes.

The first pass counts values by their leading digits, so to speak: each column's values fall
into cells of about 6% relative width, and a cell keeps its number of values, the smallest and
the largest. Any wanted rank then lies in a known cell, whatever columns, groups or unions of
groups are asked for. Only where such a cell holds different values does another pass over the
data look into it, for all open questions at once.

Values that a later step will add (a fill value for every missing one, say) can be counted in
without touching the data. So medians, fills by these medians, and quartiles of the filled
columns take two passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells, and values of opened cells, that the driver holds.
DRIVER_CELLS = 100_000
# Questions that one filter over the data may name.
OPEN_RANGES = 400
_PARTS = 1024
ALL = object()


@dataclass(frozen=True)
class Want:
    """A quantile of one column, over one group or all; ``added`` holds (value, times) pairs."""

    column: str
    prob: float
    group: object = ALL
    added: tuple[tuple[float, int], ...] = ()


def _first_cell(value: Column) -> Column:
    size = F.least(F.floor(F.log(F.abs(value)) * 16), F.lit(100_000)) + 50_000
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value) * size).cast("double")


def _between(low: float, high: float) -> Column:
    return (F.col("value") >= F.lit(low)) & (F.col("value") <= F.lit(high))


def interpolated(n: int, prob: float, at) -> float | None:
    """The linearly interpolated quantile of n sorted values, where ``at(rank)`` gives a value."""
    if not n:
        return None
    h = (n - 1) * prob
    low, high = at(math.floor(h)), at(math.ceil(h))
    if h == math.floor(h) or low == high:
        return low
    return (math.ceil(h) - h) * low + (h - math.floor(h)) * high


class PrefixCounts:
    """Counts by cell of every column and group; made by ``count_prefixes``."""

    def __init__(self, values: DataFrame, rows: list):
        self._values = values
        self._cells: dict[tuple, list] = defaultdict(list)
        self.missing: dict[tuple, int] = defaultdict(int)
        self.groups = sorted({r.group for r in rows}, key=lambda g: (g is not None, g))
        for r in rows:
            if r.cell is None:
                self.missing[r.column, r.group] = r.n
            else:
                self._cells[r.column, r.group].append((r.low, r.high, r.n))

    def _runs(self, want: Want) -> list[tuple[float, float, int]]:
        """Cells of a question in order; those that overlap are one."""
        groups = self.groups if want.group is ALL else [want.group]
        cells = [c for g in groups for c in self._cells.get((want.column, g), [])]
        cells += [(value, value, times) for value, times in want.added if times]
        runs: list[tuple[float, float, int]] = []
        for low, high, n in sorted(cells):
            if runs and (low < runs[-1][1] or low == high == runs[-1][1]):
                runs[-1] = (runs[-1][0], max(high, runs[-1][1]), runs[-1][2] + n)
            else:
                runs.append((low, high, n))
        return runs

    def _answers(self, wants: Sequence[Want]) -> tuple[list[float | None], dict[tuple, int]]:
        """What is known about each question, and the ranges of values still to be opened."""
        found, unresolved = [], {}
        for want in wants:
            runs = self._runs(want)

            def at(rank: int) -> float:
                for low, high, n in runs:
                    if rank < n:
                        if low != high:
                            unresolved[want.column, want.group, low, high] = n
                        return low
                    rank -= n
                raise IndexError(rank)

            found.append(interpolated(sum(n for *_, n in runs), want.prob, at))
        return found, unresolved

    def estimates(self, wants: Sequence[Want]) -> list[float | None]:
        """Quantiles within the width of a cell, without a pass over the data."""
        return self._answers(wants)[0]

    def quantiles(self, wants: Sequence[Want]) -> list[float | None]:
        """The linearly interpolated quantile for each question; None where there is no value.

        Passes over the data are shared by all questions. What they find is kept, so questions
        that depend on other answers can be asked along with these, by their estimates.
        """
        while True:
            found, unresolved = self._answers(wants)
            if not unresolved:
                return found
            self._open(dict(list(unresolved.items())[:OPEN_RANGES]))

    def _open(self, ranges: dict[tuple, int]) -> None:
        """Replaces the cells in some ranges by finer ones, or by single values if these are few."""
        single = sum(ranges.values()) <= DRIVER_CELLS
        inside, cell = F.lit(False), F.lit(None).cast("double")
        for i, (column, group, low, high) in enumerate(ranges):
            here = (F.col("column") == column) & _between(low, high)
            if group is not ALL:
                here &= F.col("group").eqNullSafe(F.lit(group))
            inside |= here
            # Halves first, so that the width of a range can't overflow.
            part = F.floor((F.col("value") / 2 - low / 2) / (high / 2 - low / 2) * _PARTS)
            cell = F.when(here, part + i * (_PARTS + 1)).otherwise(cell)
        rows = _counted(self._values.where(inside), F.col("value") if single else cell).collect()
        for column, group, low, high in ranges:
            for key in list(self._cells):
                if key[0] == column and (group is ALL or key[1] == group):
                    self._cells[key] = [c for c in self._cells[key] if not (low <= c[0] and c[1] <= high)]
        for r in rows:
            self._cells[r.column, r.group].append((r.low, r.high, r.n))


def _counted(values: DataFrame, cell: Column) -> DataFrame:
    return values.groupBy("column", "group", cell.alias("cell")).agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )


def count_prefixes(df: DataFrame, columns: Sequence[str], group: str) -> PrefixCounts | None:
    """Counts the values of ``columns`` by cell within each value of ``group``.

    Null and NaN values are only counted as missing. Returns None if there are more groups and
    cells than the driver should hold.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in columns))
    values = df.select(F.col(group).alias("group"), F.inline(pairs))
    cells = _counted(values, _first_cell(F.col("value"))).limit(DRIVER_CELLS + 1).collect()
    return PrefixCounts(values, cells) if len(cells) <= DRIVER_CELLS else None
