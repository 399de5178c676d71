"""IQR bounds, IQR row filtering and winsorizing (clipping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import LINEAR, exact_quantiles
from ledgerline.operators.scalars import one_row


def long_form(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per (input row, column) with the column's value as a double; nulls kept."""
    return df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
                for c in columns
            ])
        ).alias("_kv")
    ).select(f"_kv.{name_col}", f"_kv.{value_col}")


def iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    k: float = 1.5,
    method: str = LINEAR,
) -> DataFrame:
    """Per column: ``column_name, n, q1, q3, low, high`` over non-null values.

    ``low = q1 - k * (q3 - q1)`` and ``high = q3 + k * (q3 - q1)``. All columns share one
    quantile job over a long form of the data; an all-null column gives nulls.
    """
    q = exact_quantiles(long_form(df, columns), "value", [0.25, 0.75], ["q1", "q3"], ["column_name"], method=method)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "n", "q1", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("low"),
        (F.col("q3") + F.lit(k) * iqr).alias("high"),
    )


def single_column_bounds(df: DataFrame, column: str, k: float = 1.5, method: str = LINEAR) -> DataFrame:
    """One-row ``low, high`` of ``column``."""
    q = exact_quantiles(df, column, [0.25, 0.75], ["q1", "q3"], method=method)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        (F.col("q1") - F.lit(k) * iqr).alias("low"),
        (F.col("q3") + F.lit(k) * iqr).alias("high"),
    )


def iqr_filter(df: DataFrame, column: str, k: float = 1.5, method: str = LINEAR) -> DataFrame:
    """Keeps rows whose ``column`` lies within the IQR bounds, both ends inclusive.

    Rows with a null value are dropped. The two bounds are computed first and enter the
    plan as literals, so the range filter is pushed into the Parquet scan.
    """
    b = one_row(single_column_bounds(df, column, k, method))
    return keep_between(df, column, b["low"], b["high"])


def keep_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high``; no rows when a bound is null."""
    v = F.col(column)
    if low is None or high is None:
        return df.where(F.lit(False))
    return df.where(v.isNotNull() & (v >= F.lit(low)) & (v <= F.lit(high)))


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clips to [low, high] as a double; null stays null (unlike ``least``/``greatest``)."""
    v = value.cast("double")
    return F.when(v < low, low).when(v > high, high).otherwise(v)
