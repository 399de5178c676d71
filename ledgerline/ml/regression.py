"""Boosted-tree regression of transaction amount from order attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.ml.split import SEED, hash_split
from ledgerline.ml.stages import ColumnDropper, MedianFiller, ModeFiller, OrdinalEncoder, Standardizer
from ledgerline.session import checkpointed

NUMERIC = ["quantity", "unit_price", "customer_age"]
CATEGORICAL = ["region", "category", "payment_method", "customer_gender"]
# Boosting settings: 150 rounds at learning rate 0.1, seed 42; trees of depth 5 over 64
# bins, checkpointed every 10 rounds to keep the lineage short.
BOOSTING = {"maxIter": 150, "stepSize": 0.1, "seed": SEED, "maxDepth": 5, "maxBins": 64, "checkpointInterval": 10}
# Training rows of a task, at least and at most; all rounds read them from memory.
TASK_ROWS = (20_000, 1_000_000)


def regression_pipeline(label_col: str = "amount") -> Pipeline:
    """Median fill then standardize numeric columns; mode fill then sorted ordinal codes
    for categorical columns (unseen as -1); gradient-boosted trees on top."""
    scaled = [f"{c}__z" for c in NUMERIC]
    coded = [f"{c}__code" for c in CATEGORICAL]
    return Pipeline(stages=[
        MedianFiller(inputCols=NUMERIC),
        Standardizer(inputCols=NUMERIC, outputCols=scaled),
        ModeFiller(inputCols=CATEGORICAL),
        OrdinalEncoder(inputCols=CATEGORICAL, outputCols=coded),
        VectorAssembler(inputCols=scaled + coded, outputCol="features"),
        ColumnDropper(inputCols=scaled + coded),
        GBTRegressor(featuresCol="features", labelCol=label_col, **BOOSTING),
    ])


def split_rows(rows: DataFrame) -> DataFrame:
    """Seeded 80/20 split by a hash of each row's values, checkpointed."""
    cols = [c for c in rows.columns]
    return checkpointed(hash_split(rows.withColumn("amount", F.col("amount").cast("double")), cols))


def fit_amount_model(train: DataFrame) -> PipelineModel:
    return regression_pipeline().fit(train)


def holdout_metrics(predictions: DataFrame, n_train: int, label_col: str = "amount") -> DataFrame:
    """``n_train, n_test, r2, rmse, mae`` of the test predictions in one aggregate."""
    err = F.col(label_col) - F.col("prediction")
    m = predictions.agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(err * err).alias("_sse"), F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(label_col).alias("_vp"),
    )
    sst = F.col("_vp") * F.col("n_test")
    return m.select(
        F.lit(n_train).cast("long").alias("n_train"), "n_test",
        F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"),
        (F.col("_sae") / F.col("n_test")).alias("mae"),
    )
