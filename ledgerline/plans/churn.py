"""Subscriber churn study: null-token reading, label encoding, tests and features.

Input is ``telco_customers``: a subscriber export whose text columns use '', ' ', 'NA',
'N/A' and 'null' for missing values, with a free-text churn label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.functions.parse import to_number_or_null
from ledgerline.functions.tokens import infer_text_types, read_with_null_tokens, tokens_to_null, with_null_tokens
from ledgerline.functions.text import normalize_text, strip_space
from ledgerline.operators.aggregates import dictionary_codes
from ledgerline.operators.outliers import long_form
from ledgerline.operators.quantiles import exact_quantiles, running_totals
from ledgerline.operators.stats import box_stats, chi_square_independence, welch_t_test
from ledgerline.operators.scalars import one_row
from ledgerline.session import checkpointed, read_table, run_dir

# Churn label texts, after trimming and lower-casing, that mean churned (1) or retained (0).
POSITIVE_LABELS = ["yes", "true", "1"]
NEGATIVE_LABELS = ["no", "false", "0"]
# The label column, identifier names dropped from the features (any case), and the
# seeded 80/20 split.
LABEL_COLUMN = "churn"
ID_COLUMN_NAMES = ["customerid", "customer_id"]
SPLIT_SEED = 42
TEST_SHARE = 0.2


class UnmappableLabelError(ValueError):
    """Raised when churn labels cannot be mapped to 0 or 1."""


def load_telco(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telco_customers")


def telco_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column after null-token reading: inferred type and null count."""
    typed = read_with_null_tokens(load_telco(spark, tables_dir))
    fields = typed.schema.fields
    one = typed.agg(*[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_n{i}") for i, f in enumerate(fields)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(fields)
    ])))


def analysis_table(raw: DataFrame) -> DataFrame:
    """Null tokens read and text columns typed from all their values; then churn and
    contract as trimmed text and the charges as numbers (unparsable text null)."""
    tokened = with_null_tokens(raw)
    types = infer_text_types(tokened)
    special = {
        "churn": strip_space(F.col("churn").cast("string")),
        "contract": strip_space(F.col("contract").cast("string")),
        "monthly_charges": to_number_or_null(F.col("monthly_charges").cast("string")),
    }
    if "total_charges" in tokened.columns:
        special["total_charges"] = to_number_or_null(F.col("total_charges").cast("string"))
    cols = []
    for name in tokened.columns:
        if name in special:
            cols.append(special[name].alias(name))
        elif name in types:
            cols.append(F.col(name).cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return tokened.select(*cols)


def label_of(churn: Column) -> Column:
    """1 for churned labels, 0 for retained labels, null when unmappable."""
    n = normalize_text(churn)
    return F.when(n.isin(POSITIVE_LABELS), F.lit(1)).when(n.isin(NEGATIVE_LABELS), F.lit(0))


# Most unmappable labels spelled out in the error; a longer list is written out whole.
LISTED_BAD_LABELS = 1000


def check_labels(df: DataFrame, churn_col: str = LABEL_COLUMN) -> DataFrame:
    """Fails listing the sorted distinct unmappable normalized labels; returns ``df``.

    The distinct bad values are found by a distributed aggregate; the message spells them
    out, or the first ones and the folder that holds the whole sorted list.
    """
    bad = (
        df.select(normalize_text(F.col(churn_col)).alias("_n"), label_of(F.col(churn_col)).alias("_l"))
        .where(F.col("_l").isNull())
        .select("_n").distinct()
    )
    first = bad.orderBy(F.col("_n").asc_nulls_first()).limit(LISTED_BAD_LABELS + 1).collect()
    if first:
        more = ""
        if len(first) > LISTED_BAD_LABELS:
            first = first[:LISTED_BAD_LABELS]
            path = run_dir(df.sparkSession, "unmappable_labels")
            bad.orderBy(F.col("_n").asc_nulls_first()).select(F.col("_n").alias("label")).write.json(path)
            more = f" and more; all are listed in {path}"
        shown = ", ".join("null" if r["_n"] is None else repr(r["_n"]) for r in first)
        raise UnmappableLabelError(f"churn labels that cannot be mapped to 0 or 1: {shown}{more}")
    return df


def churn_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label per distinct raw churn text with row counts; fails on unmappable labels."""
    raw = check_labels(load_telco(spark, tables_dir))
    return raw.groupBy(F.col("churn").alias("churn_raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "churn_raw", label_of(F.col("churn_raw")).cast("int").alias("label"), "rows"
    )


CHURN_LABEL_ENCODING_SQL = r"""
SELECT churn AS churn_raw,
       CASE WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1
            WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('no', 'false', '0') THEN 0 END::INTEGER AS label,
       COUNT(*) AS rows
FROM telco_customers GROUP BY churn
"""


def feature_roles(df: DataFrame) -> list[tuple[str, str]]:
    """``(column, role)`` in table order: label, dropped identifier, numeric, categorical."""
    roles = []
    for f in df.schema.fields:
        if f.name == LABEL_COLUMN:
            role = "label"
        elif f.name.lower() in ID_COLUMN_NAMES:
            role = "dropped"
        elif isinstance(f.dataType, NumericType):
            role = "numeric"
        else:
            role = "categorical"
        roles.append((f.name, role))
    return roles


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every column of the analysis table."""
    table = analysis_table(load_telco(spark, tables_dir))
    return spark.createDataFrame(feature_roles(table), "column_name string, role string")


def charges_and_groups(raw: DataFrame) -> DataFrame:
    tokened = with_null_tokens(raw)
    return tokened.select(
        strip_space(F.col("churn")).alias("churn"),
        to_number_or_null(F.col("monthly_charges").cast("string")).alias("monthly_charges"),
        strip_space(F.col("contract")).alias("contract"),
    )


def churn_charges_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of monthly charges, churned against retained subscribers."""
    t = charges_and_groups(load_telco(spark, tables_dir))
    n = F.lower(F.col("churn"))
    return welch_t_test(t, "monthly_charges", n.isin(POSITIVE_LABELS), n.isin(NEGATIVE_LABELS))


def contract_churn_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of contract type against churn label text."""
    return chi_square_independence(charges_and_groups(load_telco(spark, tables_dir)), "contract", "churn")


def churn_charge_box_of(raw: DataFrame) -> DataFrame:
    return box_stats(charges_and_groups(raw), "monthly_charges", "churn")


def churn_charge_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of monthly charges per churn label text."""
    return churn_charge_box_of(load_telco(spark, tables_dir))


def exact_auc(df: DataFrame, score_col: str, label_col: str, groups: Sequence[str] = ()) -> DataFrame:
    """ROC AUC over all (positive, negative) pairs, ties counting one half, for each group.

    Rows collapse to ``(score, positives, negatives)``; the negatives ranked below each
    score come from distributed prefix sums, so no pair is ever formed. Columns: the groups and
    ``n_pos, n_neg, auc`` (auc null when a class is empty).
    """
    s = df.where(F.col(score_col).isNotNull() & ~F.isnan(score_col) & F.col(label_col).isNotNull())
    per_score = s.groupBy(*groups, F.col(score_col).cast("double").alias("_s")).agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label_col) == 0, 1)).alias("_neg")
    )
    ranked = running_totals(per_score, groups, "_s", ["_neg"])
    wins = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") * 0.5)).alias("_wins"),
    )
    return wins.select(
        *groups,
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def charges_churn_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of monthly charge as a churn score."""
    raw = load_telco(spark, tables_dir)
    t = with_null_tokens(raw).select(
        label_of(F.col("churn")).alias("label"),
        to_number_or_null(F.col("monthly_charges").cast("string")).alias("score"),
    )
    return exact_auc(t, "score", "label")


CHARGES_CHURN_AUC_SQL = r"""
WITH t AS (
  SELECT CASE WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1
              WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('no', 'false', '0') THEN 0 END AS label,
         CASE WHEN monthly_charges IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL
              WHEN regexp_matches(regexp_replace(monthly_charges, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(monthly_charges, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS score
  FROM telco_customers),
k AS (SELECT * FROM t WHERE score IS NOT NULL AND label IS NOT NULL),
r AS (SELECT label, RANK() OVER (ORDER BY score) + (COUNT(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM k)
SELECT COUNT(*) FILTER (WHERE label = 1) AS n_pos, COUNT(*) FILTER (WHERE label = 0) AS n_neg,
       CASE WHEN COUNT(*) FILTER (WHERE label = 1) = 0 OR COUNT(*) FILTER (WHERE label = 0) = 0 THEN NULL
            ELSE (SUM(rk) FILTER (WHERE label = 1) - COUNT(*) FILTER (WHERE label = 1) * (COUNT(*) FILTER (WHERE label = 1) + 1) / 2.0)
                 / (COUNT(*) FILTER (WHERE label = 1) * COUNT(*) FILTER (WHERE label = 0)) END AS auc
FROM r
"""


def split_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """A 64-bit hash of the key and the seed: the same on every run and partitioning."""
    return F.xxhash64(key, F.lit(seed))


def hash_split(key: Column, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'test' for about ``test_share`` of keys, else 'train'; a function of key and seed."""
    bucket = F.pmod(split_hash(key, seed), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(test_share * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))


def customer_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 train/test assignment per distinct customer."""
    ids = load_telco(spark, tables_dir).select("customer_id").distinct()
    return ids.select("customer_id", hash_split(F.col("customer_id")).alias("split"))


def stratified_assignment(df: DataFrame, key_col: str, label_col: str, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """``key, label, split`` with round(test_share * m) test keys per label of m keys.

    Keys are ordered within their label by a seeded hash (ties by key), and the first
    ones in that order form the test side. The order positions are distributed prefix
    counts, so a large class is never ranked in one task.
    """
    keyed = df.select(key_col, label_col).withColumns({
        "_o": F.struct(split_hash(F.col(key_col), seed).alias("h"), F.col(key_col).alias("k")),
        "_one": F.lit(1).cast("long"),
    })
    pos = running_totals(keyed, [label_col], "_o", ["_one"])
    sizes = keyed.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
    j = pos.join(F.broadcast(sizes), label_col)
    k = F.bround(F.col("_m") * F.lit(test_share), 0)
    return j.select(key_col, label_col, F.when(F.col("_one_before") < k, "test").otherwise("train").alias("split"))


def labelled_customers(raw: DataFrame) -> DataFrame:
    """One row per distinct customer with its label; fails on unmappable labels."""
    checked = check_labels(raw)
    return checked.select("customer_id", label_of(F.col("churn")).cast("int").alias("label")).distinct()


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split per churn label, keeping the churn share on both sides."""
    return stratified_assignment(labelled_customers(load_telco(spark, tables_dir)), "customer_id", "label")


def numeric_features(table: DataFrame) -> list[str]:
    return [c for c, r in feature_roles(table) if r == "numeric"]


def categorical_features(table: DataFrame) -> list[str]:
    return [c for c, r in feature_roles(table) if r == "categorical"]


def impute_median_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill value of each numeric feature and how many nulls it fills."""
    table = analysis_table(load_telco(spark, tables_dir))
    cols = numeric_features(table)
    longf = long_form(table, cols)
    med = exact_quantiles(longf, "value", [0.5], ["median"], ["column_name"])
    nulls = longf.groupBy("column_name").agg(F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"))
    return med.join(nulls, "column_name").select(
        "column_name", "median", F.when(F.col("median").isNull(), F.lit(0)).otherwise(F.col("_nulls")).cast("long").alias("filled")
    )


def one_hot_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot indicators of trimmed contract type per raw contract text."""
    raw = load_telco(spark, tables_dir)
    t = raw.select(F.col("contract").alias("contract_raw"), strip_space(tokens_to_null(F.col("contract"))).alias("contract"))
    per_raw = t.groupBy("contract_raw", "contract").agg(F.count(F.lit(1)).alias("rows"))
    codes = dictionary_codes(t.select("contract"), ["contract"]).where(F.col("code") >= 0).select(
        F.col("value").alias("contract"), "code"
    )
    width = one_row(codes.agg(F.count(F.lit(1)).alias("k")))["k"]
    j = per_raw.join(codes, "contract", "left")
    if width == 0:
        indicators = F.array().cast("array<int>")
    else:
        indicators = F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i == F.col("code"), F.lit(1)).otherwise(F.lit(0))
        )
    return j.select("contract_raw", "contract", indicators.cast("array<int>").alias("indicators"), "rows")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row weights N / (K * rows) that balance churned and retained classes."""
    raw = check_labels(load_telco(spark, tables_dir))
    return class_weights(raw.select(label_of(F.col("churn")).alias("label")), "label")


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    per = checkpointed(df.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows")))
    tot = one_row(per.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")))
    return per.select(
        F.col(label_col).cast("int").alias("label"), "rows",
        (F.lit(float(tot["n"] or 0)) / (F.lit(tot["k"]) * F.col("rows"))).alias("weight"),
    )


_TOKENED_CHARGES_SQL = r"""
WITH t AS (SELECT CASE WHEN churn IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL
                       ELSE regexp_replace(churn, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') END AS churn,
                  CASE WHEN monthly_charges IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL
                       WHEN regexp_matches(regexp_replace(monthly_charges, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'),
                                           '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN TRY_CAST(regexp_replace(monthly_charges, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS x
           FROM telco_customers)
"""

CHURN_CHARGE_BOX_SQL = _TOKENED_CHARGES_SQL + """,
v AS (SELECT churn, x FROM t WHERE churn IS NOT NULL AND x IS NOT NULL),
q AS (SELECT churn, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY churn)
SELECT q.churn, q.n, q.q1, q.median, q.q3,
       MIN(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q USING (churn) GROUP BY q.churn, q.n, q.q1, q.median, q.q3
"""

BALANCED_CLASS_WEIGHTS_SQL = r"""
WITH l AS (SELECT CASE WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('yes', 'true', '1') THEN 1
                       WHEN lower(regexp_replace(churn, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('no', 'false', '0') THEN 0 END AS label
           FROM telco_customers),
c AS (SELECT label, COUNT(*) AS rows FROM l GROUP BY label)
SELECT label::INTEGER AS label, rows, (SELECT SUM(rows) FROM c) / ((SELECT COUNT(*) FROM c) * rows) AS weight FROM c
"""


# Columns of the subscriber export and whether they arrive as text.
TELCO_COLUMNS = [
    ("customer_id", True), ("gender", True), ("senior_citizen", False), ("tenure_months", False),
    ("internet_service", True), ("contract", True), ("payment_method", True), ("monthly_charges", True),
    ("total_charges", True), ("churn", True),
]


def _token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL ELSE {c} END"


TELCO_NULL_TOKENS_SQL = "WITH t AS (SELECT " + ", ".join(
    (_token_sql(c) if text else c) + f" AS {c}" for c, text in TELCO_COLUMNS
) + " FROM telco_customers)\n" + " UNION ALL ".join(
    (
        f"""SELECT '{c}' AS column_name,
            CASE WHEN COUNT({c}) = 0 THEN 'string'
                 WHEN COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '^[+-]?[0-9]+$')) = 0 THEN 'bigint'
                 WHEN COUNT(*) FILTER (WHERE {c} IS NOT NULL
                      AND NOT regexp_matches({c}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double'
                 ELSE 'string' END AS data_type,
            COUNT(*) - COUNT({c}) AS nulls FROM t"""
        if text else
        f"SELECT '{c}' AS column_name, 'bigint' AS data_type, COUNT(*) - COUNT({c}) AS nulls FROM t"
    )
    for c, text in TELCO_COLUMNS
)

IMPUTE_MEDIAN_FEATURES_SQL = _TOKENED_CHARGES_SQL.replace(
    "FROM telco_customers)",
    """, senior_citizen::DOUBLE AS senior_citizen, tenure_months::DOUBLE AS tenure_months,
                  TRY_CAST(CASE WHEN total_charges IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL ELSE total_charges END AS DOUBLE) AS total_charges
           FROM telco_customers)""",
) + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, quantile_cont({col}, 0.5) AS median,
        CASE WHEN COUNT({col}) = 0 THEN 0 ELSE COUNT(*) - COUNT({col}) END AS filled FROM t"""
    for name, col in [("senior_citizen", "senior_citizen"), ("tenure_months", "tenure_months"),
                      ("monthly_charges", "x"), ("total_charges", "total_charges")]
)

ONE_HOT_CONTRACT_SQL = r"""
WITH t AS (SELECT contract AS contract_raw,
                  regexp_replace(CASE WHEN contract IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL ELSE contract END,
                                 '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS contract FROM telco_customers),
cats AS (SELECT list_sort(list(DISTINCT contract)) AS cs FROM t WHERE contract IS NOT NULL)
SELECT contract_raw, contract,
       list_transform(cs, lambda x: CASE WHEN x = contract THEN 1 ELSE 0 END)::INTEGER[] AS indicators,
       COUNT(*) AS rows
FROM t CROSS JOIN cats GROUP BY contract_raw, contract, cs
"""
