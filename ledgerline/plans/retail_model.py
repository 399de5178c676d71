"""Amount regression and the full sales study over outlier-filtered transactions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.ml.regression import TASK_ROWS, fit_amount_model, split_rows, holdout_metrics
from ledgerline.operators.outliers import keep_between, single_column_bounds
from ledgerline.operators.scalars import one_row
from ledgerline.operators.stats import (
    box_stats,
    chi_square_independence,
    correlation_matrix,
    equal_width_histogram,
    gaussian_kde,
    welch_t_test,
)
from ledgerline.functions.parse import iso_date_or_null
from ledgerline.operators.aggregates import dense_crosstab, monthly_totals
from ledgerline.plans.retail import (
    BUSAN,
    NUMERIC_COLUMNS,
    SEOUL,
    UNKNOWN_LABEL,
    group_sales,
    load_retail,
    outlier_filtered,
)
from ledgerline.session import checkpointed, dealt, reused, run_concurrently, run_dir

PREDICTION_TOLERANCE = 1e-6


def train_amount_regression(kept: DataFrame, model_path: str) -> DataFrame:
    """Fits on the training split, saves and reloads the model, fails unless the reloaded
    model predicts the same on every test row, and returns the test metrics."""
    rows = kept.select("region", "category", "payment_method", "customer_gender", "quantity", "unit_price",
                       "customer_age", F.col("amount").cast("double").alias("amount"))
    split = split_rows(rows)
    train = split.where(F.col("split") == "train").drop("split")
    # Row ids of a checkpointed table are stable, so both models see the same rows.
    test = checkpointed(split.where(F.col("split") == "test").drop("split").withColumn("_rid", F.monotonically_increasing_id()))
    n_train = train.count()
    model = fit_amount_model(dealt(train, n_train, *TASK_ROWS))
    model.write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    pred = checkpointed(model.transform(test).select("_rid", "amount", "prediction"))
    again = reloaded.transform(test).select("_rid", F.col("prediction").alias("_again"))
    differs = pred.join(again, "_rid").where(F.abs(F.col("prediction") - F.col("_again")) > PREDICTION_TOLERANCE).count()
    if differs:
        raise RuntimeError(f"reloaded regression model predicts differently on {differs} rows")
    return holdout_metrics(pred, n_train)


def amount_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree regression of amount after the outlier filter, with test metrics."""
    kept = outlier_filtered(load_retail(spark, tables_dir))
    return train_amount_regression(kept, f"{run_dir(spark, 'amount_regression')}/model")


def sales_eda_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full sales study: EDA tables written beside a one-table summary of the
    outlier filter, the Seoul-Busan t-test, the region-category chi-square test and the
    amount regression.

    Returns rows ``section, name, value``.
    """
    df = load_retail(spark, tables_dir)
    out = run_dir(spark, "sales_eda_model")
    bounds = one_row(single_column_bounds(df, "amount"))
    rows = df.count()
    # The kept rows feed nine tables and three tests, so they are cached for the job.
    with reused(keep_between(df, "amount", bounds["low"], bounds["high"])) as kept:
        dated = kept.select(iso_date_or_null(F.col("order_date")).alias("_d"), "amount")
        labelled = kept.select(
            F.coalesce(F.col("region"), F.lit(UNKNOWN_LABEL)).alias("region"),
            F.coalesce(F.col("category"), F.lit(UNKNOWN_LABEL)).alias("category"), "amount",
        )
        tables = {
            "histogram": lambda: equal_width_histogram(kept, "amount", 30),
            "kde": lambda: gaussian_kde(kept, "amount", 200, 30),
            "category_box": lambda: box_stats(kept, "amount", "category"),
            "correlation": lambda: correlation_matrix(kept, NUMERIC_COLUMNS),
            "monthly": lambda: monthly_totals(dated, "_d", "amount"),
            "crosstab": lambda: dense_crosstab(kept, "region", "category"),
            "labelled_sales": lambda: group_sales(labelled),
        }
        run_concurrently([
            (lambda name=name, build=build: build().write.parquet(f"{out}/{name}")) for name, build in tables.items()
        ])
        t = one_row(welch_t_test(kept, "amount", F.col("region") == SEOUL, F.col("region") == BUSAN))
        chi = one_row(chi_square_independence(kept, "region", "category"))
        reg = one_row(train_amount_regression(kept, f"{out}/model"))
        n_kept = kept.count()

    summary = [
        ("outlier_filter", "low", bounds["low"]), ("outlier_filter", "high", bounds["high"]),
        ("outlier_filter", "rows", rows), ("outlier_filter", "kept", n_kept),
    ]
    summary += [("seoul_busan_t_test", c, t[c]) for c in ["n_a", "n_b", "mean_a", "mean_b", "t_stat", "dof", "p_value"]]
    summary += [("region_category_chi_square", c, chi[c]) for c in ["chi2", "dof", "p_value"]]
    summary += [("amount_regression", c, reg[c]) for c in ["n_train", "n_test", "r2", "rmse", "mae"]]
    return spark.createDataFrame(
        [(sec, name, None if v is None else float(v)) for sec, name, v in summary], "section string, name string, value double"
    )
