"""Retail transaction analytics: outlier filtering, regional sales, EDA tables and tests.

Input is the ``retail_txn`` table: one row per sale with order date text, Korean region
and category names, payment and customer attributes and numeric quantity, unit price,
customer age and amount. Keys and values may be null, and rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import iso_date_or_null
from ledgerline.operators.aggregates import column_modes, dense_crosstab, dictionary_codes, monthly_totals
from ledgerline.operators.compare import reconcile
from ledgerline.operators.outliers import iqr_bounds, iqr_filter
from ledgerline.operators.quantiles import NEAREST, approx_quantiles, exact_quantiles
from ledgerline.operators.stats import (
    box_stats,
    chi_square_independence,
    correlation_matrix,
    equal_width_histogram,
    gaussian_kde,
    welch_t_test,
)
from ledgerline.session import read_table

NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_age", "amount"]
CATEGORICAL_COLUMNS = ["region", "category", "payment_method", "customer_gender"]
FEATURE_NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_age"]

# Label used for a missing region or category in chart tables ("unknown" in Korean).
UNKNOWN_LABEL = "미상"
# The two regions compared by the t-test: Seoul and Busan.
SEOUL = "서울"
BUSAN = "부산"


def load_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_txn")


def group_sales(df: DataFrame, keep_null_amount_groups: bool = True) -> DataFrame:
    """Total, mean and count of ``amount`` per (region, category); null keys form groups.

    ``total_sales`` is 0 for a group whose amounts are all null; ``sales_count`` counts
    non-null amounts. Ordered by total descending.
    """
    return (
        df.groupBy("region", "category")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_sales"),
            F.avg("amount").alias("average_sales"),
            F.count("amount").alias("sales_count"),
        )
        .orderBy(F.col("total_sales").desc(), "region", "category")
    )


def outlier_filtered(df: DataFrame, method: str = "linear") -> DataFrame:
    """Rows whose amount lies within the IQR bounds of all amounts (inclusive)."""
    return iqr_filter(df, "amount", 1.5, method)


def outlier_filtered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per region and category after dropping IQR outliers of amount."""
    return group_sales(outlier_filtered(load_retail(spark, tables_dir)))


OUTLIER_FILTERED_SALES_SQL = """
WITH b AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM retail_txn),
kept AS (SELECT r.* FROM retail_txn r, b
         WHERE r.amount BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))
SELECT region, category, SUM(amount) AS total_sales, AVG(amount) AS average_sales,
       COUNT(*) AS sales_count
FROM kept GROUP BY region, category ORDER BY total_sales DESC
"""


def region_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per region and category over all rows, no outlier filter."""
    return group_sales(load_retail(spark, tables_dir))


REGION_CATEGORY_SALES_SQL = """
SELECT region, category, COALESCE(SUM(amount), 0) AS total_sales, AVG(amount) AS average_sales,
       COUNT(amount) AS sales_count
FROM retail_txn GROUP BY region, category ORDER BY total_sales DESC
"""


def iqr_bounds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and IQR bounds of quantity, unit price, customer age and amount."""
    return iqr_bounds(load_retail(spark, tables_dir), NUMERIC_COLUMNS).select("column_name", "q1", "q3", "low", "high")


IQR_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
        quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS low,
        quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS high
        FROM retail_txn"""
    for c in NUMERIC_COLUMNS
)


def quantile_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles and median of amount per region."""
    return exact_quantiles(load_retail(spark, tables_dir), "amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["region"])


QUANTILE_LINEAR_SQL = """
SELECT region, COUNT(amount) AS n, quantile_cont(amount, 0.25) AS q1,
       quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
FROM retail_txn GROUP BY region
"""


def quantile_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-rank quartiles of all amounts: x(round((n - 1) * q)), half to even."""
    q = exact_quantiles(load_retail(spark, tables_dir), "amount", [0.25, 0.5, 0.75], ["a", "b", "c"], method=NEAREST)
    return q.select(
        F.inline(F.array(*[
            F.struct(F.lit(p).alias("q"), F.col("n").alias("n"), F.col(c).alias("value"))
            for p, c in [(0.25, "a"), (0.5, "b"), (0.75, "c")]
        ]))
    )


QUANTILE_NEAREST_SQL = """
WITH s AS (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) - 1 AS i FROM retail_txn WHERE amount IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM s),
q AS (SELECT * FROM (VALUES (0.25), (0.5), (0.75)) t(q))
SELECT q.q::DOUBLE AS q, n.n AS n, s.amount AS value
FROM q CROSS JOIN n LEFT JOIN s ON s.i = round_even((n.n - 1) * q.q, 0)
"""


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of amount per region (bounded-memory sketch)."""
    return approx_quantiles(load_retail(spark, tables_dir), "amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["region"])


def region_category_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense transaction counts per region and category of outlier-filtered rows."""
    return dense_crosstab(outlier_filtered(load_retail(spark, tables_dir)), "region", "category")


_KEPT_SQL = """
WITH b AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM retail_txn),
kept AS (SELECT r.* FROM retail_txn r, b
         WHERE r.amount BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))
"""

REGION_CATEGORY_CROSSTAB_SQL = _KEPT_SQL + """,
c AS (SELECT region, category, COUNT(*) AS cnt FROM kept
      WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category),
r AS (SELECT DISTINCT region FROM c), k AS (SELECT DISTINCT category FROM c)
SELECT r.region, k.category, COALESCE(c.cnt, 0) AS count
FROM r CROSS JOIN k LEFT JOIN c ON c.region = r.region AND c.category = k.category
"""


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total outlier-filtered amount per calendar month, gap months as zero."""
    kept = outlier_filtered(load_retail(spark, tables_dir))
    dated = kept.select(iso_date_or_null(F.col("order_date")).alias("_d"), "amount")
    return monthly_totals(dated, "_d", "amount")


MONTHLY_SALES_SQL = _KEPT_SQL + """,
d AS (SELECT date_trunc('month', TRY_STRPTIME(trim(order_date), '%Y-%m-%d'))::DATE AS month, amount FROM kept
      WHERE regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
s AS (SELECT month, SUM(amount) AS amount FROM d WHERE month IS NOT NULL GROUP BY month),
cal AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT cal.month, COALESCE(s.amount, 0)::DOUBLE AS amount FROM cal LEFT JOIN s USING (month) ORDER BY cal.month
"""


def labelled_region_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: outlier-filtered sales per region and category, missing keys labelled."""
    kept = outlier_filtered(load_retail(spark, tables_dir))
    return (
        kept.select(
            F.coalesce(F.col("region"), F.lit(UNKNOWN_LABEL)).alias("region"),
            F.coalesce(F.col("category"), F.lit(UNKNOWN_LABEL)).alias("category"),
            "amount",
        )
        .groupBy("region", "category")
        .agg(F.sum("amount").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), "region", "category")
    )


LABELLED_REGION_CATEGORY_SALES_SQL = _KEPT_SQL + """
SELECT COALESCE(region, '미상') AS region, COALESCE(category, '미상') AS category, SUM(amount) AS total_sales
FROM kept GROUP BY 1, 2 ORDER BY total_sales DESC
"""


def correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of the numeric attributes of outlier-filtered rows."""
    return correlation_matrix(outlier_filtered(load_retail(spark, tables_dir)), NUMERIC_COLUMNS)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of outlier-filtered amounts."""
    return equal_width_histogram(outlier_filtered(load_retail(spark, tables_dir)), "amount", 30)


AMOUNT_HISTOGRAM_SQL = _KEPT_SQL + """,
st AS (SELECT MIN(amount) AS lo, MAX(amount) AS hi, (MAX(amount) - MIN(amount)) / 30.0 AS w FROM kept),
binned AS (SELECT CASE WHEN st.hi = st.lo THEN 1 ELSE LEAST(FLOOR((amount - st.lo) / st.w) + 1, 30) END::INTEGER AS bin
      FROM kept, st WHERE amount IS NOT NULL),
c AS (SELECT bin, COUNT(*) AS cnt FROM binned GROUP BY bin),
g AS (SELECT i::INTEGER AS bin FROM range(1, 31) t(i), st WHERE st.hi > st.lo OR i = 1)
SELECT g.bin,
       CASE WHEN st.hi = st.lo THEN st.lo ELSE st.lo + (g.bin - 1) * st.w END AS lower,
       CASE WHEN st.hi = st.lo THEN st.hi ELSE st.lo + g.bin * st.w END AS upper,
       COALESCE(c.cnt, 0) AS count
FROM g CROSS JOIN st LEFT JOIN c USING (bin) ORDER BY g.bin
"""


def amount_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of outlier-filtered amounts at 200 points."""
    return gaussian_kde(outlier_filtered(load_retail(spark, tables_dir)), "amount", 200, 30)


def category_amount_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of outlier-filtered amounts per category."""
    return box_stats(outlier_filtered(load_retail(spark, tables_dir)), "amount", "category")


def seoul_busan_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of outlier-filtered amounts, Seoul against Busan."""
    kept = outlier_filtered(load_retail(spark, tables_dir))
    return welch_t_test(kept, "amount", F.col("region") == SEOUL, F.col("region") == BUSAN)


def region_category_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence of region and category, outlier-filtered rows."""
    return chi_square_independence(outlier_filtered(load_retail(spark, tables_dir)), "region", "category")


def impute_mode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical attribute and how many nulls it fills."""
    return column_modes(load_retail(spark, tables_dir), CATEGORICAL_COLUMNS)


IMPUTE_MODE_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
        (SELECT {c} FROM retail_txn WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS mode,
        CASE WHEN COUNT({c}) = 0 THEN 0 ELSE COUNT(*) - COUNT({c}) END AS filled FROM retail_txn)"""
    for c in CATEGORICAL_COLUMNS
)


def ordinal_encode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of the categorical attributes by sorted value; -1 for null."""
    return dictionary_codes(load_retail(spark, tables_dir), CATEGORICAL_COLUMNS)


ORDINAL_ENCODE_SALES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value,
        CASE WHEN {c} IS NULL THEN -1 ELSE (DENSE_RANK() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1) END::INTEGER AS code,
        COUNT(*) AS rows FROM retail_txn GROUP BY {c}"""
    for c in CATEGORICAL_COLUMNS
)


def standard_scale_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of quantity, unit price and customer age."""
    df = load_retail(spark, tables_dir)
    aggs = []
    for c in FEATURE_NUMERIC_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__m").alias("mean"),
            F.when(F.col(f"{c}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__s")).alias("scale"),
        )
        for c in FEATURE_NUMERIC_COLUMNS
    ])))


STANDARD_SCALE_SALES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean,
        CASE WHEN STDDEV_POP({c}) = 0 THEN 1.0 ELSE STDDEV_POP({c}) END AS scale FROM retail_txn"""
    for c in FEATURE_NUMERIC_COLUMNS
)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared, RMSE and MAE of amount predicted by quantity times unit price."""
    df = load_retail(spark, tables_dir).where(
        F.col("amount").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    err = F.col("amount") - F.col("quantity") * F.col("unit_price")
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop("amount").alias("_vp"),
    )
    sst = F.col("_vp") * F.col("n")
    return m.select(
        "n",
        F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        (F.col("_sae") / F.col("n")).alias("mae"),
    )


REGRESSION_METRICS_SQL = """
WITH d AS (SELECT amount, quantity * unit_price AS p FROM retail_txn
           WHERE amount IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
m AS (SELECT AVG(amount) AS mu FROM d)
SELECT COUNT(*) AS n,
       CASE WHEN SUM((amount - mu) * (amount - mu)) = 0 THEN NULL
            ELSE 1 - SUM((amount - p) * (amount - p)) / SUM((amount - mu) * (amount - mu)) END AS r2,
       SQRT(AVG((amount - p) * (amount - p))) AS rmse, AVG(ABS(amount - p)) AS mae
FROM d, m
"""


def engine_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the outlier-filtered sales with linear and nearest-rank quartiles."""
    df = load_retail(spark, tables_dir)
    a = group_sales(outlier_filtered(df))
    b = group_sales(outlier_filtered(df, NEAREST))
    return reconcile(a, b, ["region", "category"], ["total_sales", "average_sales", "sales_count"])


CATEGORY_AMOUNT_BOX_SQL = _KEPT_SQL + """,
v AS (SELECT category, amount AS x FROM kept WHERE category IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT category, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY category)
SELECT q.category, q.n, q.q1, q.median, q.q3,
       MIN(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q USING (category) GROUP BY q.category, q.n, q.q1, q.median, q.q3
"""

CORRELATION_MATRIX_SQL = _KEPT_SQL + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2
                  OR var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0
                  OR var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0 THEN NULL
             WHEN '{a}' = '{b}' THEN 1.0
             ELSE corr({a}, {b}) END AS corr
        FROM kept"""
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS
)


AMOUNT_KDE_SQL = _KEPT_SQL + """,
v AS (SELECT amount AS x FROM kept WHERE amount IS NOT NULL),
st AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, STDDEV_SAMP(x) AS s FROM v),
p AS (SELECT i::INTEGER AS point,
             CASE WHEN i = 199 THEN hi ELSE lo + i * (hi - lo) / 199.0 END AS px,
             n, lo, hi, s * pow(n, -0.2) AS h
      FROM range(0, 200) t(i), st WHERE n >= 2 AND s > 0),
d AS (SELECT point, SUM(exp(-0.5 * ((px - x) / h) * ((px - x) / h))) AS k FROM p, v GROUP BY point)
SELECT p.point, p.px AS x, d.k / (p.n * p.h * sqrt(2 * pi())) AS density,
       d.k / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 30 AS scaled
FROM p JOIN d USING (point) ORDER BY p.point
"""
