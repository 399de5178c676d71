"""Grouped aggregates: dense cross tables, gap-filled months, top-k, modes, dictionary codes."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import running_totals


# Pieces that the column values of a dense table are dealt into.
PAIR_BUCKETS = 64
# Cells of a dense table that the driver may fill in.
DRIVER_PAIRS = 10_000


def every_pair(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Every row of ``rows`` with every row of ``columns``, for outputs that are dense by design.

    The column values are dealt into buckets and each row visits every bucket, so the pairs
    are made by a join on the bucket, whatever the number of values.
    """
    visits = rows.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))))
    dealt = columns.withColumn("_bucket", F.pmod(F.xxhash64(*columns.columns), F.lit(PAIR_BUCKETS)).cast("int"))
    return visits.join(dealt, "_bucket").drop("_bucket")


def dense_sums(sums: DataFrame, row_col: str, col_col: str, sum_col: str) -> DataFrame:
    """``sums`` (one row per pair) with a row for every pair of a non-null row and column value.

    Missing sums are 0. A column value counts even if its row value is null. A small table is
    completed on the driver, a larger one by ``every_pair``.
    """
    found = sums.select(row_col, col_col, sum_col).limit(DRIVER_PAIRS + 1).collect()
    rows = sorted({r[0] for r in found if r[0] is not None})
    columns = sorted({r[1] for r in found if r[1] is not None})
    if len(found) <= DRIVER_PAIRS and len(rows) * len(columns) <= DRIVER_PAIRS:
        known = {(r[0], r[1]): r[2] for r in found}
        dense = [(r, c, known.get((r, c)) or 0.0) for r in rows for c in columns]
        types = (pa.string(), pa.string(), pa.float64())
        columns_of = list(zip(*dense)) or [()] * 3
        return sums.sparkSession.createDataFrame(
            pa.table({n: pa.array(v, t) for n, v, t in zip((row_col, col_col, sum_col), columns_of, types)})
        )
    dense = every_pair(
        sums.select(row_col).where(F.col(row_col).isNotNull()).distinct(),
        sums.select(col_col).where(F.col(col_col).isNotNull()).distinct(),
    )
    return dense.join(sums, [row_col, col_col], "left").select(
        row_col, col_col, F.coalesce(F.col(sum_col), F.lit(0.0)).alias(sum_col)
    )


def dense_crosstab(df: DataFrame, row_col: str, col_col: str, count_col: str = "count") -> DataFrame:
    """Counts per (row, column) pair for every pair of the two margins, zero when absent.

    Rows with a null in either key are dropped. The pair counts come from a partial
    aggregate; the distinct column values are paired with the distinct row values, so the
    output is exactly the dense table.
    """
    kept = df.select(row_col, col_col).where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    counts = kept.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_col))
    dense = every_pair(counts.select(row_col).distinct(), counts.select(col_col).distinct())
    return dense.join(counts, on=[row_col, col_col], how="left").select(
        row_col, col_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def monthly_totals(df: DataFrame, date_col: str, value_col: str, month_col: str = "month", total_col: str = "amount") -> DataFrame:
    """Sum of ``value_col`` per calendar month, every month from the first to the last.

    Rows with a null date are dropped; months without rows appear with 0. The month
    calendar is generated from the one-row date range, so it grows with the span of
    dates, not with the data.
    """
    dated = df.where(F.col(date_col).isNotNull()).select(
        F.trunc(F.col(date_col), "month").alias(month_col), F.col(value_col)
    )
    sums = dated.groupBy(month_col).agg(F.sum(value_col).alias("_sum"))
    calendar = sums.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi")).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias(month_col)
    )
    return (
        calendar.join(sums, on=month_col, how="left")
        .select(month_col, F.coalesce(F.col("_sum"), F.lit(0.0)).cast("double").alias(total_col))
        .orderBy(month_col)
    )


def top_k(df: DataFrame, key_col: str, k: int, count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts, ties by key ascending.

    Counting is a partial aggregate, so a key holding a large share of rows is combined
    inside each task before the shuffle; the final ordering keeps only ``k`` rows per
    task (take-ordered).
    """
    counts = df.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)
    # At most k rows reach this window, so its single partition is bounded.
    order = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank_col), key_col, count_col)


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``column_name, mode, filled``.

    ``mode`` is the most frequent non-null text, ties to the smallest text; ``filled`` is
    the number of nulls it would replace (0 when the column is all null, mode null).
    Value counts are partial aggregates and the winner is a ``min`` over
    ``(-count, value)`` structs, so no group of values is gathered in one place.
    """
    kv = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.*")
    counts = kv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.min(F.struct((-F.col("_c")).alias("_nc"), F.col("value").alias("_v"))).alias("_best")
    )
    nulls = counts.where(F.col("value").isNull()).select("column_name", F.col("_c").alias("_nulls"))
    names = counts.select("column_name").distinct()
    return (
        names.join(best, "column_name", "left").join(nulls, "column_name", "left")
        .select(
            "column_name",
            F.col("_best._v").alias("mode"),
            F.when(F.col("_best").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("_nulls"), F.lit(0))).cast("long").alias("filled"),
        )
    )


def dictionary_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct value: ``column_name, value, code, rows``.

    Codes number the distinct non-null texts of each column 0, 1, 2, ... in code point
    order; null gets -1. Codes are distributed prefix counts over the sorted distinct
    values, so a high-cardinality column is never sorted in one task.
    """
    kv = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.*")
    counts = kv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    present = counts.where(F.col("value").isNotNull()).withColumn("_one", F.lit(1).cast("long"))
    # Spark compares strings by their UTF-8 bytes, which is code point order.
    coded = running_totals(present, ["column_name"], "value", ["_one"]).select(
        "column_name", "value", F.col("_one_before").cast("int").alias("code"), "rows"
    )
    missing = counts.where(F.col("value").isNull()).select("column_name", "value", F.lit(-1).alias("code"), "rows")
    return coded.unionByName(missing)
