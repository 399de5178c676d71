"""Small aggregate results used as constants in later plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> dict:
    """The single row of an aggregate without grouping, as a dict on the driver.

    Bounds, medians and totals are a handful of numbers; turning them into literals lets
    the plans that use them filter and project without joining, and lets a filter on
    them reach the Parquet scan.
    """
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()


def lit_double(value) -> Column:
    """A double literal, null when ``value`` is None."""
    return F.lit(value).cast("double")
