"""Learned cleaning rules for order lines: medians, fallback and clipping bounds.

Rules are fitted once and kept as a small table ``(rule, target, value)``:

* ``price_median`` / category text: median price of the category;
* ``price_fallback`` / ``unit_price``: median of all prices, taken before any filling;
* ``bound_low`` and ``bound_high`` / ``unit_price`` and ``quantity``: IQR bounds over
  the filled data.

Applying the rules learns nothing from the new data, so the same rules clean later
batches and streams identically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import iso_date_or_null, price_or_null
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.outliers import clip, iqr_bounds
from ledgerline.operators.prefix_counts import Want, count_prefixes
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.scalars import lit_double, one_row
from ledgerline.session import checkpointed

RULES_SCHEMA = "rule string, target string, value double"
# Label given to a missing region.
UNKNOWN_REGION = "Unknown"
# Clipped unit prices above this amount are flagged.
HIGH_PRICE_THRESHOLD = 100_000
# Rules that the driver reads at once; more are joined as a table.
DRIVER_RULES = 10_000


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines: price parsed (unparsable and negative null), date parsed."""
    return raw.withColumns({
        "unit_price": price_or_null(F.col("unit_price").cast("string")),
        "order_date": iso_date_or_null(F.col("order_date").cast("string")),
    })


def category_medians(lines: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """``category, n, median`` of non-null prices per exact category text (null included)."""
    return exact_quantiles(lines, price_col, [0.5], ["median"], ["category"])


def overall_median(lines: DataFrame, price_col: str = "unit_price") -> DataFrame:
    """One-row ``median`` of all non-null prices."""
    return exact_quantiles(lines, price_col, [0.5], ["median"]).select("median")


def medians_table(spark: SparkSession, medians: dict[str, float]) -> DataFrame:
    """``category, median`` of medians that the driver holds, to be sent to every task."""
    columns = {"category": pa.array(list(medians), pa.string()), "median": pa.array(list(medians.values()), pa.float64())}
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def fill_prices(lines: DataFrame, medians: DataFrame | dict[str, float], fallback: float | None) -> DataFrame:
    """Fills null ``unit_price`` with its category median, else the fallback.

    ``medians`` has ``category, median`` (null categories never match), or is a dictionary;
    ``fallback`` is the overall median (a number or None). Adds ``_filled_from``
    ('category', 'fallback' or null).
    """
    if isinstance(medians, dict):
        m = medians_table(lines.sparkSession, medians)
    else:
        m = broadcast_if_small(medians.where(F.col("category").isNotNull()).select("category", "median"))
    joined = lines.join(m.withColumnRenamed("median", "_cat_median"), on="category", how="left")
    price = F.col("unit_price")
    fb = lit_double(fallback)
    return joined.withColumns({
        "_filled_from": F.when(price.isNull() & F.col("_cat_median").isNotNull(), F.lit("category"))
        .when(price.isNull() & fb.isNotNull(), F.lit("fallback")),
        "unit_price": F.coalesce(price, F.col("_cat_median"), fb),
    }).drop("_cat_median")


def medians_with_fallback(lines: DataFrame, price_col: str = "unit_price") -> tuple[DataFrame, float | None]:
    """Category medians and the overall median from one quantile job.

    Each line is counted twice, once under its category and once under an overall
    group, so both levels share a single pass over the data. Returns the category
    medians table and the overall median.
    """
    levels = lines.select(
        F.explode(F.array(
            F.struct(F.lit(False).alias("_overall"), F.col("category").alias("category"), F.col(price_col).alias("_p")),
            F.struct(F.lit(True).alias("_overall"), F.lit(None).cast("string").alias("category"), F.col(price_col).alias("_p")),
        )).alias("_l")
    ).select("_l.*")
    med = checkpointed(exact_quantiles(levels, "_p", [0.5], ["median"], ["_overall", "category"]))
    medians = med.where(~F.col("_overall")).select("category", "n", "median")
    fallback = one_row(med.where(F.col("_overall")).select("median"))["median"]
    return medians, fallback


@dataclass(frozen=True)
class Fills:
    """What missing prices are filled with, and the IQR bounds that follow."""

    medians: dict[str, float | None]
    fallback: float | None
    bounds: dict[str, tuple[float | None, float | None]]


def fills_and_bounds(lines: DataFrame, fallback_after_filling: bool = False, k: float = 1.5) -> Fills | None:
    """Category medians, a fallback for other prices, and bounds of the filled columns.

    The fallback is the median of all prices, or of all prices after categories are filled.
    Bounds are ``q1 - k * IQR`` and ``q3 + k * IQR`` of ``unit_price`` and ``quantity``.
    Returns None where there are too many categories to count values by category on the
    driver.
    """
    counts = count_prefixes(lines, ["unit_price", "quantity"], "category")
    if counts is None:
        return None
    groups = [g for g in counts.groups if g is not None]

    def by_category(medians: Sequence[float | None]) -> tuple[tuple[float, int], ...]:
        return tuple((m, counts.missing["unit_price", g]) for g, m in zip(groups, medians) if m is not None)

    def questions(medians: Sequence[float | None], fallback: float | None) -> list[Want]:
        filled = by_category(medians)
        rest = sum(n for (column, _), n in counts.missing.items() if column == "unit_price") - sum(n for _, n in filled)
        added = filled if fallback is None else (*filled, (fallback, rest))
        return [
            *(Want("unit_price", 0.5, g) for g in groups),
            Want("unit_price", 0.5, added=filled if fallback_after_filling else ()),
            *(Want("unit_price", q, added=added) for q in (0.25, 0.75)),
            *(Want("quantity", q) for q in (0.25, 0.75)),
        ]

    # Each answer depends on those before it, so estimates come first and the exact values of
    # all of them are then looked up together.
    answers = counts.estimates(questions([None] * len(groups), None))
    for answer in (counts.estimates, counts.quantiles, counts.quantiles, counts.quantiles):
        answers = answer(questions(answers[: len(groups)], answers[len(groups)]))
    q1, q3, quantity_q1, quantity_q3 = answers[len(groups) + 1:]

    def around(low: float | None, high: float | None) -> tuple[float | None, float | None]:
        return (None, None) if low is None else (low - k * (high - low), high + k * (high - low))

    bounds = {"unit_price": around(q1, q3), "quantity": around(quantity_q1, quantity_q3)}
    return Fills(dict(zip(groups, answers)), answers[len(groups)], bounds)


def fit_cleaning_rules(lines: DataFrame) -> DataFrame:
    """Learns the rules table from parsed order lines (see module docstring).

    Medians and bounds come from shared passes over counted values. With more categories
    than the driver should hold, they are computed as tables, with the same result.
    """
    found = fills_and_bounds(lines)
    if found is None:
        return _rules_of_many_categories(lines)
    rows = [("price_median", category, median) for category, median in found.medians.items()]
    rows.append(("price_fallback", "unit_price", found.fallback))
    rows += [(rule, column, bound) for column, pair in found.bounds.items() for rule, bound in zip(("bound_low", "bound_high"), pair)]
    types = {"rule": pa.string(), "target": pa.string(), "value": pa.float64()}
    return lines.sparkSession.createDataFrame(pa.table({n: pa.array(c, t) for (n, t), c in zip(types.items(), zip(*rows))}))


def _rules_of_many_categories(lines: DataFrame) -> DataFrame:
    medians, fallback = medians_with_fallback(lines)
    filled = fill_prices(lines.select("category", "unit_price", "quantity"), medians, fallback)
    bounds = iqr_bounds(filled, ["unit_price", "quantity"])
    fallback_row = lines.sparkSession.createDataFrame([("price_fallback", "unit_price", fallback)], RULES_SCHEMA)
    return (
        medians.where(F.col("category").isNotNull())
        .select(F.lit("price_median").alias("rule"), F.col("category").alias("target"), F.col("median").alias("value"))
        .unionByName(fallback_row)
        .unionByName(bounds.select(F.lit("bound_low").alias("rule"), F.col("column_name").alias("target"), F.col("low").alias("value")))
        .unionByName(bounds.select(F.lit("bound_high").alias("rule"), F.col("column_name").alias("target"), F.col("high").alias("value")))
    )


def save_rules(rules: DataFrame, path: str) -> DataFrame:
    """Writes the rules table to a new folder and returns it read back from storage."""
    rules.coalesce(1).write.parquet(path)
    return load_rules(rules.sparkSession, path)


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def _read_rules(rules: DataFrame) -> tuple[DataFrame | dict[str, float], dict[tuple[str, str], float | None]]:
    """Category medians, and the other rules by rule and target."""
    is_median = F.col("rule") == "price_median"
    rows = rules.limit(DRIVER_RULES + 1).collect()
    if len(rows) <= DRIVER_RULES:
        medians = {r.target: r.value for r in rows if r.rule == "price_median"}
    else:
        medians = rules.where(is_median).select(F.col("target").alias("category"), F.col("value").alias("median"))
        rows = rules.where(~is_median).collect()
    return medians, {(r.rule, r.target): r.value for r in rows if r.rule != "price_median"}


def apply_cleaning_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleans raw order lines with fitted rules.

    Price and date are parsed, null prices take the category median or the fallback,
    a null region becomes 'Unknown', quantity and price are clipped to the bounds as
    doubles, ``sales = unit_price * quantity * (1 - discount)`` (null when discount is
    null) and ``flag`` is 1 when the clipped price exceeds 100,000. One output row per
    input row; works on batch and streaming inputs alike.
    """
    lines = parse_order_lines(raw)
    medians, other = _read_rules(rules)
    filled = fill_prices(lines, medians, other["price_fallback", "unit_price"])
    qty, price = (
        clip(F.col(c), lit_double(other["bound_low", c]), lit_double(other["bound_high", c])) for c in ("quantity", "unit_price")
    )
    out = filled.select(
        "order_id", "order_date",
        F.coalesce(F.col("region"), F.lit(UNKNOWN_REGION)).alias("region"),
        "category", qty.alias("quantity"), price.alias("unit_price"), F.col("discount").cast("double").alias("discount"),
    )
    return out.withColumns({
        "sales": F.col("unit_price") * F.col("quantity") * (F.lit(1.0) - F.col("discount")),
        "flag": F.when(F.col("unit_price") > HIGH_PRICE_THRESHOLD, F.lit(1)).otherwise(F.lit(0)),
    })
