"""Order-line cleaning: price and date parsing, imputation, clipping and reporting.

Input is ``raw_orders`` (order lines exported as text, before cleaning) and the
``category_info`` dimension. Cleaning rules are learned once and reapplied, so new
batches and streams are cleaned exactly like the history they were fitted on.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import iso_date_or_null, price_or_null
from ledgerline.operators.cleaning import (
    apply_cleaning_rules,
    fit_cleaning_rules,
    medians_with_fallback,
    parse_order_lines,
    save_rules,
)
from ledgerline.operators.aggregates import dense_sums
from ledgerline.operators.joins import join_many_to_one
from ledgerline.operators.outliers import iqr_bounds
from ledgerline.operators.quantiles import IN_MEMORY_DISTINCT_LIMIT, exact_quantiles, join_on_groups
from ledgerline.operators.scalars import lit_double
from ledgerline.session import checkpointed, read_table, reused, run_concurrently, run_dir, spread

RAW_COLUMNS = ["order_id", "order_date", "region", "category", "quantity", "unit_price", "discount"]
CLEAN_COLUMNS = ["order_id", "order_date", "region", "category", "quantity", "unit_price", "discount", "sales", "flag"]
# Lines dated in this range form the history that later lines are cleaned with.
HISTORY_START = "2025-01-01"
HISTORY_END = "2025-06-30"


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_orders")


def load_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_info")


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed price per distinct raw price text, with line counts."""
    raw = load_orders(spark, tables_dir)
    return raw.groupBy(F.col("unit_price").alias("unit_price_raw")).agg(F.count(F.lit(1)).alias("lines")).select(
        "unit_price_raw", price_or_null(F.col("unit_price_raw")).alias("unit_price"), "lines"
    )


CLEAN_PRICE_SQL = r"""
SELECT unit_price AS unit_price_raw,
       CASE WHEN regexp_matches(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'),
                                '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 AND TRY_CAST(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS DOUBLE) >= 0
            THEN TRY_CAST(regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS unit_price,
       COUNT(*) AS lines
FROM raw_orders GROUP BY unit_price
"""


def order_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ISO date per distinct raw order date text, with line counts."""
    raw = load_orders(spark, tables_dir)
    return raw.groupBy(F.col("order_date").alias("order_date_raw")).agg(F.count(F.lit(1)).alias("lines")).select(
        "order_date_raw", iso_date_or_null(F.col("order_date_raw")).alias("order_date"), "lines"
    )


ORDER_DATE_PARSE_SQL = r"""
SELECT order_date AS order_date_raw,
       CASE WHEN regexp_matches(regexp_replace(order_date, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_STRPTIME(regexp_replace(order_date, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'), '%Y-%m-%d')::DATE END AS order_date,
       COUNT(*) AS lines
FROM raw_orders GROUP BY order_date
"""


def impute_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How null prices are filled per category: category median or overall fallback."""
    lines = parse_order_lines(load_orders(spark, tables_dir)).select("category", "unit_price")
    medians, fallback = medians_with_fallback(lines)
    per_cat = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("unit_price").isNull(), 1)).alias("_nulls")
    )
    # A null category has no median of its own: its nulls take the fallback.
    j = join_on_groups(per_cat, medians.where(F.col("category").isNotNull()).select("category", "median"), ["category"], how="left")
    by_cat = F.col("median").isNotNull()
    has_fallback = F.lit(fallback is not None)
    return j.select(
        "category", F.col("median").alias("price_median"), "lines",
        F.when(by_cat, F.col("_nulls")).otherwise(F.lit(0)).cast("long").alias("from_category"),
        F.when(~by_cat & has_fallback, F.col("_nulls")).otherwise(F.lit(0)).cast("long").alias("from_fallback"),
    )


def winsorize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR clipping bounds of quantity and parsed price, and how many values each moves."""
    lines = load_orders(spark, tables_dir).select(
        F.col("quantity").cast("double").alias("quantity"), price_or_null(F.col("unit_price")).alias("unit_price")
    )
    cols = ["quantity", "unit_price"]
    bounds = {r["column_name"]: (r["low"], r["high"]) for r in iqr_bounds(lines, cols).collect()}
    counts = lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[x for c in cols for x in (
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"_nulls_{c}"),
            F.count(F.when(F.col(c) < lit_double(bounds[c][0]), 1)).alias(f"_raised_{c}"),
            F.count(F.when(F.col(c) > lit_double(bounds[c][1]), 1)).alias(f"_lowered_{c}"),
        )],
    )
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), lit_double(bounds[c][0]).alias("low"), lit_double(bounds[c][1]).alias("high"),
            F.col(f"_raised_{c}").alias("raised"), F.col(f"_lowered_{c}").alias("lowered"),
            F.col(f"_nulls_{c}").alias("nulls"), F.col("_rows").alias("rows"),
        )
        for c in cols
    ])))


def fit_rules_on(raw: DataFrame) -> DataFrame:
    """Fits cleaning rules on raw order lines."""
    return fit_cleaning_rules(parse_order_lines(raw).select("category", "unit_price", "quantity"))


def fit_cleaning_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns cleaning rules from all order lines and stores them for reuse."""
    rules = fit_rules_on(load_orders(spark, tables_dir))
    return save_rules(rules, f"{run_dir(spark, 'cleaning_rules')}/all_lines")


def history_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """History (valid ISO date in the first half of 2025) and the remaining new lines."""
    d = iso_date_or_null(F.col("order_date"))
    in_history = F.coalesce(d.between(F.lit(HISTORY_START).cast("date"), F.lit(HISTORY_END).cast("date")), F.lit(False))
    return raw.where(in_history), raw.where(~in_history)


def fit_history_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules fitted on the history lines, stored for reuse by later batches and streams."""
    history, _ = history_split(load_orders(spark, tables_dir))
    return save_rules(fit_rules_on(history), f"{run_dir(spark, 'cleaning_rules')}/history")


def apply_cleaning_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the lines outside the history with rules learned from the history only."""
    rules = fit_history_rules(spark, tables_dir)
    _, new_lines = history_split(load_orders(spark, tables_dir))
    return apply_cleaning_rules(new_lines, rules).select(*CLEAN_COLUMNS)


def rules_of_all_lines(raw: DataFrame) -> DataFrame:
    """Rules fitted on all lines, read from the three columns they depend on."""
    with reused(parse_order_lines(raw).select("category", "unit_price", "quantity")) as lines:
        return fit_cleaning_rules(lines)


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines cleaned with rules fitted on all lines, without category names."""
    raw = load_orders(spark, tables_dir)
    return apply_cleaning_rules(spread(raw), rules_of_all_lines(raw)).select(*CLEAN_COLUMNS)


def enrich(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds ``category_name`` by a many-to-one lookup; fails on repeated category keys."""
    dim = categories.select("category", "category_name")
    return join_many_to_one(lines, dim, ["category"], "category_info").select(*lines.columns, "category_name")


def category_summary_of(clean: DataFrame, rows: int | None = None) -> DataFrame:
    """Lines, mean and median price and total sales per category.

    If ``rows``, the number of lines, is known and small enough for any category's prices to
    fit in memory, one aggregate computes everything.
    """
    kept = clean.where(F.col("category").isNotNull())
    aggs = [
        F.count("order_id").alias("orders"),
        F.avg("unit_price").alias("_avg"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("_total"),
    ]
    if rows is not None and rows <= IN_MEMORY_DISTINCT_LIMIT:
        agg = kept.groupBy("category").agg(*aggs, F.percentile("unit_price", 0.5).alias("_median"))
    else:
        med = exact_quantiles(kept, "unit_price", [0.5], ["_median"], ["category"]).select("category", "_median")
        agg = kept.groupBy("category").agg(*aggs).join(med, "category")
    return agg.select(
        "category", "orders", F.bround("_avg", 1).alias("avg_price"), F.bround("_median", 1).alias("median_price"),
        F.bround("_total", 1).alias("total_sales"),
    )


def category_region_pivot_of(clean: DataFrame) -> DataFrame:
    """Sales of every category in every region that occurs, also among lines without a category."""
    sums = clean.groupBy("category", "region").agg(F.sum("sales").alias("sales"))
    return dense_sums(sums, "category", "region", "sales").withColumn("sales", F.bround("sales", 1))


def _audit_figures(columns: list[str]) -> list[Column]:
    nulls = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in columns), F.lit(0))
    return [
        F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("null_cells"),
        F.max("quantity").cast("double").alias("max_quantity"),
    ]


def audit_of(raw: DataFrame, clean: DataFrame) -> DataFrame:
    before = raw.agg(F.lit("before").alias("stage"), *_audit_figures(RAW_COLUMNS))
    after = clean.agg(F.lit("after").alias("stage"), *_audit_figures(CLEAN_COLUMNS))
    return before.unionByName(after)


def sales_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns and stores rules, cleans every line and adds category names.

    The cleaned lines are written once. The rows returned, the category summary and the
    category-by-region pivot are read from there; the before/after audit is counted while
    they are written.
    """
    out = run_dir(spark, "sales_cleaning")
    raw = load_orders(spark, tables_dir)
    with reused(parse_order_lines(raw).select("category", "unit_price", "quantity")) as lines:
        rules = fit_cleaning_rules(lines)
        save_rules(rules, f"{out}/rules")
    before, after = Observation(), Observation()
    cleaned = apply_cleaning_rules(spread(raw).observe(before, *_audit_figures(RAW_COLUMNS)), rules).select(*CLEAN_COLUMNS)
    cleaned.observe(after, *_audit_figures(CLEAN_COLUMNS)).write.parquet(f"{out}/lines")
    clean = spark.read.schema(cleaned.schema).parquet(f"{out}/lines")
    figures = [{"stage": "before", **before.get}, {"stage": "after", **after.get}]
    audit = spark.createDataFrame(pa.Table.from_pylist(figures))
    run_concurrently([
        lambda: category_summary_of(clean, after.get["rows"]).write.parquet(f"{out}/category_summary"),
        lambda: category_region_pivot_of(clean).write.parquet(f"{out}/category_region_pivot"),
        lambda: audit.write.parquet(f"{out}/audit"),
    ])
    return enrich(clean, load_categories(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of cleaned lines: line count, mean and median price, total sales."""
    return category_summary_of(cleaned_lines(spark, tables_dir))


def category_region_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense sales of cleaned lines by category and region, rounded to one decimal."""
    return category_region_pivot_of(cleaned_lines(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null cells and maximum quantity before and after cleaning."""
    return audit_of(load_orders(spark, tables_dir), cleaned_lines(spark, tables_dir))


def category_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per raw category text with the dimension's display name and department."""
    raw = load_orders(spark, tables_dir)
    dim = load_categories(spark, tables_dir).select("category", "category_name", "department")
    enriched = join_many_to_one(raw.select("category"), dim, ["category"], "category_info")
    return enriched.groupBy("category", "category_name", "department").agg(F.count(F.lit(1)).alias("lines"))


CATEGORY_ENRICH_SQL = """
SELECT o.category, c.category_name, c.department, COUNT(*) AS lines
FROM raw_orders o LEFT JOIN category_info c ON o.category = c.category
GROUP BY o.category, c.category_name, c.department
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the raw order lines: type name, non-null and null counts."""
    raw = load_orders(spark, tables_dir)
    fields = raw.schema.fields
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    return one.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
        )
        for i, f in enumerate(fields)
    ])))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls FROM raw_orders"
    for c, t in [("order_id", "string"), ("order_date", "string"), ("region", "string"), ("category", "string"),
                 ("quantity", "bigint"), ("unit_price", "string"), ("discount", "double")]
)


# Reference SQL (DuckDB) for the cleaning jobs. Shared steps: parse prices (trimmed
# decimal text, negatives null), category medians and the fallback median over parsed
# prices, filled prices, IQR bounds over the filled data, and the cleaned lines.
_CLEANING_CTES = r"""
WITH t AS (SELECT *, regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS _txt,
                  regexp_replace(order_date, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS _dtxt
           FROM raw_orders),
p AS (SELECT *, CASE WHEN regexp_matches(_txt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                          AND TRY_CAST(_txt AS DOUBLE) >= 0 THEN TRY_CAST(_txt AS DOUBLE) END AS price,
                CASE WHEN regexp_matches(_dtxt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_STRPTIME(_dtxt, '%Y-%m-%d')::DATE END AS odate
      FROM t),
med AS (SELECT category, quantile_cont(price, 0.5) AS m FROM p WHERE category IS NOT NULL GROUP BY category),
fb AS (SELECT quantile_cont(price, 0.5) AS f FROM p),
filled AS (SELECT p.*, COALESCE(p.price, med.m, fb.f) AS fprice,
                  CASE WHEN p.price IS NOT NULL THEN NULL WHEN med.m IS NOT NULL THEN 'category'
                       WHEN fb.f IS NOT NULL THEN 'fallback' END AS filled_from
           FROM p LEFT JOIN med ON p.category = med.category CROSS JOIN fb),
b AS (SELECT quantile_cont(fprice, 0.25) - 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS plo,
             quantile_cont(fprice, 0.75) + 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS phi,
             quantile_cont(quantity, 0.25) - 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qlo,
             quantile_cont(quantity, 0.75) + 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qhi
      FROM filled),
clean AS (SELECT order_id, odate AS order_date, COALESCE(region, 'Unknown') AS region, category,
                 CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE quantity END::DOUBLE AS quantity,
                 CASE WHEN fprice < plo THEN plo WHEN fprice > phi THEN phi ELSE fprice END::DOUBLE AS unit_price,
                 discount
          FROM filled CROSS JOIN b),
cl AS (SELECT *, unit_price * quantity * (1 - discount) AS sales,
              CASE WHEN unit_price > 100000 THEN 1 ELSE 0 END::INTEGER AS flag FROM clean)
"""

IMPUTE_PRICE_BY_CATEGORY_SQL = _CLEANING_CTES + """
SELECT p.category, med.m AS price_median, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE p.price IS NULL AND med.m IS NOT NULL) AS from_category,
       COUNT(*) FILTER (WHERE p.price IS NULL AND med.m IS NULL AND fb.f IS NOT NULL) AS from_fallback
FROM p LEFT JOIN med ON p.category = med.category CROSS JOIN fb
GROUP BY p.category, med.m
"""

FIT_CLEANING_RULES_SQL = _CLEANING_CTES + """
SELECT 'price_median' AS rule, category AS target, m AS value FROM med
UNION ALL SELECT 'price_fallback', 'unit_price', f FROM fb
UNION ALL SELECT 'bound_low', 'unit_price', plo FROM b
UNION ALL SELECT 'bound_high', 'unit_price', phi FROM b
UNION ALL SELECT 'bound_low', 'quantity', qlo FROM b
UNION ALL SELECT 'bound_high', 'quantity', qhi FROM b
"""

WINSORIZE_ORDERS_SQL = _CLEANING_CTES + """,
w AS (SELECT quantile_cont(quantity, 0.25) - 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qlo,
             quantile_cont(quantity, 0.75) + 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qhi,
             quantile_cont(price, 0.25) - 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS plo,
             quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS phi
      FROM p)
SELECT 'quantity' AS column_name, w.qlo AS low, w.qhi AS high,
       COUNT(*) FILTER (WHERE quantity < w.qlo) AS raised, COUNT(*) FILTER (WHERE quantity > w.qhi) AS lowered,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS nulls, COUNT(*) AS rows
FROM p, w GROUP BY w.qlo, w.qhi
UNION ALL
SELECT 'unit_price', w.plo, w.phi, COUNT(*) FILTER (WHERE price < w.plo), COUNT(*) FILTER (WHERE price > w.phi),
       COUNT(*) FILTER (WHERE price IS NULL), COUNT(*)
FROM p, w GROUP BY w.plo, w.phi
"""

SALES_CLEANING_SQL = _CLEANING_CTES + """
SELECT cl.order_id, cl.order_date, cl.region, cl.category, cl.quantity, cl.unit_price, cl.discount, cl.sales, cl.flag,
       ci.category_name
FROM cl LEFT JOIN category_info ci ON cl.category = ci.category
"""

CATEGORY_SUMMARY_SQL = _CLEANING_CTES + """
SELECT category, COUNT(order_id) AS orders, round_even(AVG(unit_price), 1) AS avg_price,
       round_even(quantile_cont(unit_price, 0.5), 1) AS median_price,
       round_even(COALESCE(SUM(sales), 0), 1) AS total_sales
FROM cl WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_REGION_PIVOT_SQL = _CLEANING_CTES + """,
c AS (SELECT DISTINCT category FROM cl WHERE category IS NOT NULL),
r AS (SELECT DISTINCT region FROM cl),
s AS (SELECT category, region, SUM(sales) AS s FROM cl WHERE category IS NOT NULL GROUP BY category, region)
SELECT c.category, r.region, round_even(COALESCE(s.s, 0), 1) AS sales
FROM c CROSS JOIN r LEFT JOIN s ON s.category = c.category AND s.region = r.region
"""

CLEANING_AUDIT_SQL = _CLEANING_CTES + """
SELECT 'before' AS stage, COUNT(*) AS rows,
       (COUNT(*) * 7 - COUNT(order_id) - COUNT(order_date) - COUNT(region) - COUNT(category) - COUNT(quantity)
        - COUNT(unit_price) - COUNT(discount)) AS null_cells,
       MAX(quantity)::DOUBLE AS max_quantity
FROM raw_orders
UNION ALL
SELECT 'after', COUNT(*),
       (COUNT(*) * 9 - COUNT(order_id) - COUNT(order_date) - COUNT(region) - COUNT(category) - COUNT(quantity)
        - COUNT(unit_price) - COUNT(discount) - COUNT(sales) - COUNT(flag)),
       MAX(quantity)
FROM cl
"""

APPLY_CLEANING_RULES_SQL = r"""
WITH t AS (SELECT *, regexp_replace(unit_price, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS _txt,
                  regexp_replace(order_date, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS _dtxt
           FROM raw_orders),
p AS (SELECT *, CASE WHEN regexp_matches(_txt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                          AND TRY_CAST(_txt AS DOUBLE) >= 0 THEN TRY_CAST(_txt AS DOUBLE) END AS price,
                CASE WHEN regexp_matches(_dtxt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_STRPTIME(_dtxt, '%Y-%m-%d')::DATE END AS odate
      FROM t),
h AS (SELECT * FROM p WHERE odate BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
nl AS (SELECT * FROM p WHERE odate IS NULL OR odate NOT BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
med AS (SELECT category, quantile_cont(price, 0.5) AS m FROM h WHERE category IS NOT NULL GROUP BY category),
fb AS (SELECT quantile_cont(price, 0.5) AS f FROM h),
hf AS (SELECT h.*, COALESCE(h.price, med.m, fb.f) AS fprice FROM h LEFT JOIN med ON h.category = med.category CROSS JOIN fb),
b AS (SELECT quantile_cont(fprice, 0.25) - 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS plo,
             quantile_cont(fprice, 0.75) + 1.5 * (quantile_cont(fprice, 0.75) - quantile_cont(fprice, 0.25)) AS phi,
             quantile_cont(quantity, 0.25) - 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qlo,
             quantile_cont(quantity, 0.75) + 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qhi
      FROM hf),
nf AS (SELECT nl.*, COALESCE(nl.price, med.m, fb.f) AS fprice FROM nl LEFT JOIN med ON nl.category = med.category CROSS JOIN fb),
c AS (SELECT order_id, odate AS order_date, COALESCE(region, 'Unknown') AS region, category,
             CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE quantity END::DOUBLE AS quantity,
             CASE WHEN fprice < plo THEN plo WHEN fprice > phi THEN phi ELSE fprice END::DOUBLE AS unit_price, discount
      FROM nf CROSS JOIN b)
SELECT *, unit_price * quantity * (1 - discount) AS sales, CASE WHEN unit_price > 100000 THEN 1 ELSE 0 END::INTEGER AS flag FROM c
"""
