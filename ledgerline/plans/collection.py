"""One collection run: the product load and the user validation with their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.run_summary import read_summaries
from ledgerline.plans.products import load_fetch_log, product_etl_run
from ledgerline.plans.users import load_batches, user_validation_run
from ledgerline.session import run_dir


def collection_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs both jobs into one new folder and returns the counts stored there."""
    out = run_dir(spark, "collection")
    product_etl_run(load_fetch_log(spark, tables_dir), f"{out}/products")
    user_validation_run(load_batches(spark, tables_dir), f"{out}/users")
    return read_summaries(spark, f"{out}/products/summary", f"{out}/users/summary")
