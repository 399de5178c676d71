"""Report-grade sales cleaning, headline KPIs, category ranking and run snapshots.

The report cleans order lines strictly (required columns, coercion, imputation,
quality rules, clipping), computes KPIs and the top categories, and appends each run to
a snapshot table so that earlier runs stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.formatting import thousands
from ledgerline.functions.parse import iso_date_or_null, price_or_null
from ledgerline.operators.cleaning import fill_prices, fills_and_bounds
from ledgerline.operators.outliers import clip, iqr_bounds
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.scalars import lit_double, one_row
from ledgerline.operators.validation_rules import (
    enforce,
    missing_columns_report,
    require_columns,
    rule_violations,
)
from ledgerline.plans.churn import churn_charge_box_of, load_telco
from ledgerline.plans.orders import load_orders
from ledgerline.session import checkpointed, output_dir, reused, spread

# Columns the report needs from the order lines and from the subscriber export, and the
# number of categories ranked.
REPORT_COLUMNS = ["order_id", "category", "quantity", "unit_price", "discount"]
CHURN_COLUMNS = ["churn", "monthly_charges", "contract"]
TOP_N = 10
SNAPSHOT_SCHEMA = "run_id string, generated_at timestamp, kind string, name string, rank int, value long, title string"
REPORT_TITLE = "Sales report"


def _priced(raw: DataFrame) -> DataFrame:
    return raw.withColumn("unit_price", price_or_null(F.col("unit_price").cast("string")))


def strict_fills(lines: DataFrame) -> tuple[DataFrame | dict[str, float], float | None, dict | None]:
    """Category medians, the median of all prices once these are filled in, and IQR bounds.

    The bounds hold for the filled lines. They are None where there are too many categories
    to count values by category on the driver; the caller then computes them from the lines.
    """
    found = fills_and_bounds(lines, fallback_after_filling=True)
    if found is not None:
        return {c: m for c, m in found.medians.items() if m is not None}, found.fallback, found.bounds
    med = exact_quantiles(lines.where(F.col("category").isNotNull()), "unit_price", [0.5], ["median"], ["category"])
    med = checkpointed(med.where(F.col("median").isNotNull()).select("category", "median"))
    overall = one_row(exact_quantiles(fill_prices(lines, med, None), "unit_price", [0.5], ["m"]).select("m"))["m"]
    return med, overall, None


def _filled(lines: DataFrame, medians: DataFrame | dict[str, float], overall: float | None) -> DataFrame:
    discount = F.coalesce(F.col("discount").cast("double"), F.lit(0.0))
    return fill_prices(lines, medians, overall).drop("_filled_from").withColumn("discount", discount)


def impute_strict(raw: DataFrame) -> DataFrame:
    """Parses prices, fills them by category median then by the median of the filled
    prices, and sets a null discount to 0 (the report's order of filling)."""
    lines = _priced(raw)
    medians, overall, _ = strict_fills(lines)
    return _filled(lines, medians, overall)


def quality_rules_report(filled: DataFrame) -> DataFrame:
    d = F.col("discount")
    return rule_violations(filled, {
        "quantity_null": F.col("quantity").isNull(),
        "unit_price_null": F.col("unit_price").isNull(),
        "discount_out_of_range": d.isNotNull() & ((d < 0) | (d > 1) | F.isnan(d)),
    })


def clean_strict(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly cleaned lines with ``amount``; fails on missing columns or broken rules.

    Columns named in ``keep`` are handed on unchanged.
    """
    require_columns(raw, REPORT_COLUMNS, "raw_orders")
    with reused(_priced(raw).select("category", "quantity", "unit_price", "discount")) as kept:
        medians, overall, b = strict_fills(kept)
        # A price stays missing only where there is none at all to fill it with.
        enforce(quality_rules_report(kept.withColumn("unit_price", F.coalesce("unit_price", lit_double(overall)))))
        if b is None:
            needed = _filled(kept, medians, overall)
            b = {r["column_name"]: (r["low"], r["high"]) for r in iqr_bounds(needed, ["quantity", "unit_price"]).collect()}
    filled = _filled(_priced(spread(raw)), medians, overall)
    clipped = filled.select(
        "order_id", "region", "category",
        clip(F.col("quantity"), lit_double(b["quantity"][0]), lit_double(b["quantity"][1])).alias("quantity"),
        clip(F.col("unit_price"), lit_double(b["unit_price"][0]), lit_double(b["unit_price"][1])).alias("unit_price"),
        "discount", *keep,
    )
    return clipped.withColumn("amount", F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount")))


def clean_sales_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-grade cleaning of every order line, with its net amount."""
    return clean_strict(load_orders(spark, tables_dir))


def quality_assertions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the report's quality rules after imputation; fails if any."""
    raw = require_columns(load_orders(spark, tables_dir), REPORT_COLUMNS, "raw_orders")
    return enforce(checkpointed(quality_rules_report(impute_strict(raw))))


def report_rows(clean: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """KPI rows and the top categories: ``kind, name, rank, value``."""
    kpi = clean.agg(F.sum("amount").alias("_total"), F.count_distinct("order_id").alias("_orders"))
    total = F.coalesce(F.col("_total"), F.lit(0.0))

    def row(name: str, value):
        return F.struct(
            F.lit("kpi").alias("kind"), F.lit(name).alias("name"), F.lit(None).cast("int").alias("rank"),
            value.cast("long").alias("value"),
        )

    kpi_rows = kpi.select(F.inline(F.array(
        row("total_sales", F.bround(total, 0)),
        row("order_count", F.col("_orders")),
        row("average_order", F.when(F.col("_orders") == 0, F.lit(0.0)).otherwise(F.bround(total / F.col("_orders"), 0))),
    )))
    by_cat = clean.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("amount").alias("_s"))
    top = by_cat.orderBy(F.col("_s").desc(), F.col("category").asc()).limit(top_n)
    # At most top_n rows reach this window, so its single partition is bounded.
    ranked = top.select(
        F.lit("category").alias("kind"), F.col("category").alias("name"),
        F.row_number().over(Window.orderBy(F.col("_s").desc(), F.col("category").asc())).cast("int").alias("rank"),
        F.bround(F.col("_s"), 0).cast("long").alias("value"),
    )
    return kpi_rows.unionByName(ranked)


def append_snapshot(rows: DataFrame, table_path: str, run_id: str, generated_at: dt.datetime, title: str = REPORT_TITLE) -> None:
    """Appends one run's rows, tagged with its id, start time and title, partitioned by run."""
    tagged = rows.select(
        F.lit(run_id).alias("run_id"), F.lit(generated_at).cast("timestamp").alias("generated_at"), "kind", "name", "rank", "value",
        F.lit(title).alias("title"),
    )
    tagged.write.mode("append").partitionBy("run_id").parquet(table_path)


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all stored runs; runs stored before titles were kept have a null title."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path).select(
        "run_id", "generated_at", "kind", "name", "rank", "value", "title"
    )


def run_sales_report(spark: SparkSession, tables_dir: str, snapshot_path: str, title: str = REPORT_TITLE, top_n: int = TOP_N) -> tuple[DataFrame, str]:
    """One report run: strict cleaning, KPIs, ranking and churn charge box statistics.

    The KPI and ranking rows are appended to ``snapshot_path`` under a new run id; the
    box statistics are written beside it for the same run. Returns the run's rows (read
    back from the snapshot) and the run id.
    """
    started = dt.datetime.now().replace(microsecond=0)
    run_id = f"{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    raw = load_orders(spark, tables_dir)
    telco = load_telco(spark, tables_dir)
    require_columns(telco, CHURN_COLUMNS, "telco_customers")
    rows = checkpointed(report_rows(clean_strict(raw), top_n))
    append_snapshot(rows, snapshot_path, run_id, started, title)
    box = churn_charge_box_of(telco)
    box.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(f"{snapshot_path}_churn_box")
    snap = read_snapshots(spark, snapshot_path).where(F.col("run_id") == run_id)
    return snap, run_id


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sales report run, stored as a snapshot; returns its KPI and ranking rows."""
    snap, _ = run_sales_report(spark, tables_dir, f"{output_dir(spark, 'sales_report')}/snapshots")
    return snap.select("kind", "name", "rank", "value")


def report_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the report once more and returns every stored run, earlier ones included."""
    path = f"{output_dir(spark, 'sales_report')}/snapshots"
    run_sales_report(spark, tables_dir, path)
    return read_snapshots(spark, path).drop("title")


def kpi_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report KPIs written with thousands separators, and the run time as text."""
    started = dt.datetime.now().replace(microsecond=0)
    rows = report_rows(clean_strict(load_orders(spark, tables_dir))).where(F.col("kind") == "kpi")
    shown = rows.select("name", "value", thousands(F.col("value")).alias("display"))
    when = spark.range(1).select(
        F.lit("generated_at").alias("name"), F.lit(None).cast("long").alias("value"),
        F.lit(started.strftime("%Y-%m-%d %H:%M:%S")).alias("display"),
    )
    return shown.unionByName(when)


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns missing from the report's and the churn study's inputs."""
    tables = {"raw_orders": load_orders(spark, tables_dir), "telco_customers": load_telco(spark, tables_dir)}
    return missing_columns_report(spark, tables, {"raw_orders": REPORT_COLUMNS, "telco_customers": CHURN_COLUMNS})


# Reference SQL (DuckDB) for the strict cleaning: parse, category-median fill, then the
# median of the filled prices, discount 0 for null, IQR clipping, net amount.
_STRICT_CTES = r"""
WITH p AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'),
                                              '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                           AND TRY_CAST(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS DOUBLE) >= 0
                      THEN TRY_CAST(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS price
           FROM raw_orders),
med AS (SELECT category, quantile_cont(price, 0.5) AS m FROM p WHERE category IS NOT NULL GROUP BY category),
f1 AS (SELECT p.*, COALESCE(p.price, med.m) AS price1 FROM p LEFT JOIN med ON p.category = med.category),
all_med AS (SELECT quantile_cont(price1, 0.5) AS am FROM f1),
filled AS (SELECT order_id, region, category, quantity, COALESCE(price1, am) AS fprice, COALESCE(discount, 0) AS disc
           FROM f1 CROSS JOIN all_med),
b AS (SELECT quantile_cont(fprice, 0.25) - 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS plo,
             quantile_cont(fprice, 0.75) + 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS phi,
             quantile_cont(quantity, 0.25) - 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qlo,
             quantile_cont(quantity, 0.75) + 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qhi
      FROM filled),
c AS (SELECT order_id, region, category,
             CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE quantity END::DOUBLE AS quantity,
             CASE WHEN fprice < plo THEN plo WHEN fprice > phi THEN phi ELSE fprice END::DOUBLE AS unit_price,
             disc AS discount
      FROM filled CROSS JOIN b),
cl AS (SELECT *, quantity * unit_price * (1 - discount) AS amount FROM c)
"""

CLEAN_SALES_STRICT_SQL = _STRICT_CTES + "SELECT order_id, region, category, quantity, unit_price, discount, amount FROM cl"

QUALITY_ASSERTIONS_SQL = _STRICT_CTES + """
SELECT 'quantity_null' AS rule, COUNT(*) FILTER (WHERE quantity IS NULL) AS violations,
       COUNT(*) FILTER (WHERE quantity IS NULL) = 0 AS passed FROM filled
UNION ALL SELECT 'unit_price_null', COUNT(*) FILTER (WHERE fprice IS NULL), COUNT(*) FILTER (WHERE fprice IS NULL) = 0 FROM filled
UNION ALL SELECT 'discount_out_of_range', COUNT(*) FILTER (WHERE disc < 0 OR disc > 1 OR isnan(disc)),
                 COUNT(*) FILTER (WHERE disc < 0 OR disc > 1 OR isnan(disc)) = 0 FROM filled
"""

SALES_REPORT_SQL = _STRICT_CTES + """,
k AS (SELECT COALESCE(SUM(amount), 0) AS total, COUNT(DISTINCT order_id) AS orders FROM cl),
cat AS (SELECT category, SUM(amount) AS s FROM cl WHERE category IS NOT NULL GROUP BY category)
SELECT 'kpi' AS kind, 'total_sales' AS name, NULL::INTEGER AS rank, round_even(total, 0)::BIGINT AS value FROM k
UNION ALL SELECT 'kpi', 'order_count', NULL, orders FROM k
UNION ALL SELECT 'kpi', 'average_order', NULL,
                 CASE WHEN orders = 0 THEN 0 ELSE round_even(total / orders, 0) END::BIGINT FROM k
UNION ALL SELECT * FROM (
  SELECT 'category', category, (ROW_NUMBER() OVER (ORDER BY s DESC, category))::INTEGER, round_even(s, 0)::BIGINT
  FROM cat ORDER BY s DESC, category LIMIT 10)
"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT * FROM (VALUES ('raw_orders', 'order_id'), ('raw_orders', 'category'), ('raw_orders', 'quantity'),
                      ('raw_orders', 'unit_price'), ('raw_orders', 'discount'), ('telco_customers', 'churn'),
                      ('telco_customers', 'monthly_charges'), ('telco_customers', 'contract')) AS r(table_name, missing_column)
WHERE (table_name = 'raw_orders' AND missing_column NOT IN (SELECT column_name FROM (DESCRIBE raw_orders)))
   OR (table_name = 'telco_customers' AND missing_column NOT IN (SELECT column_name FROM (DESCRIBE telco_customers)))
ORDER BY table_name, missing_column
"""


def daily_trend_of(clean: DataFrame) -> DataFrame:
    """Sales per calendar date of lines with ``order_date``, ``order_id`` and ``amount``.

    Dates without lines between the first and the last are zero. ``week_average`` covers a
    date and the six before it, fewer at the start. Lines without a date are left out.
    """
    daily = checkpointed(clean.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_sales"), F.count_distinct("order_id").alias("order_count")
    ))
    span = daily.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")).where("low is not null")
    calendar = span.select(F.explode(F.sequence("low", "high")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left").fillna(0, ["total_sales", "order_count"])
    # One row per calendar date reaches this window.
    week = Window.orderBy("order_date").rowsBetween(-6, 0)
    return filled.select(
        "order_date", "total_sales", "order_count",
        F.when(F.col("order_count") == 0, 0.0).otherwise(F.try_divide("total_sales", "order_count")).alias("average_order"),
        F.avg("total_sales").over(week).alias("week_average"),
    )


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales, orders and average order value per day, with a seven-day average."""
    clean = clean_strict(load_orders(spark, tables_dir), keep=("order_date",))
    return daily_trend_of(clean.withColumn("order_date", iso_date_or_null(F.col("order_date"))))
