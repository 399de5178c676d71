"""Reconciliation of two keyed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "<missing>"


def reconcile(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    atol: float = 1e-6,
    rtol: float = 1e-5,
    presence_col: str | None = None,
) -> DataFrame:
    """Lists every difference between ``a`` and ``b`` aligned on ``keys``.

    Keys match null to null. A key present on one side only gives one row with
    ``column_name = '<missing>'`` and the missing side's value null (the present side
    shows ``presence_col``, by default the first value column). Otherwise one row per
    value column where ``abs(a - b) > atol + rtol * abs(b)``; types are ignored (values
    compare as doubles), and a null on exactly one side is a difference.
    """
    presence_col = presence_col or value_cols[0]
    la = a.select(*keys, *[F.col(c).cast("double").alias(f"_a_{c}") for c in value_cols]).withColumn("_in_a", F.lit(True))
    lb = b.select(*[F.col(k).alias(f"_bk_{k}") for k in keys],
                  *[F.col(c).cast("double").alias(f"_b_{c}") for c in value_cols]).withColumn("_in_b", F.lit(True))
    cond = None
    for k in keys:
        t = la[k].eqNullSafe(lb[f"_bk_{k}"])
        cond = t if cond is None else cond & t
    j = la.join(lb, on=cond, how="full_outer")
    key_cols = [F.when(F.col("_in_a"), F.col(k)).otherwise(F.col(f"_bk_{k}")).alias(k) for k in keys]
    rows = [
        F.when(
            F.col("_in_a").isNull() | F.col("_in_b").isNull(),
            F.struct(F.lit(MISSING).alias("column_name"),
                     F.col(f"_a_{presence_col}").alias("value_a"),
                     F.col(f"_b_{presence_col}").alias("value_b")),
        )
    ]
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    for c in value_cols:
        va, vb = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        differs = F.when(va.isNull() & vb.isNull(), False).when(va.isNull() | vb.isNull(), True).otherwise(
            F.abs(va - vb) > F.lit(atol) + F.lit(rtol) * F.abs(vb)
        )
        rows.append(F.when(both & differs, F.struct(F.lit(c).alias("column_name"), va.alias("value_a"), vb.alias("value_b"))))
    return (
        j.select(*key_cols, F.explode(F.array_compact(F.array(*rows))).alias("_d"))
        .select(*keys, "_d.column_name", "_d.value_a", "_d.value_b")
    )
