"""Counts of one run of a job, stored beside the run's outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SUMMARY_SCHEMA = "job string, measure string, value long"


def store_summary(spark: SparkSession, path: str, job: str, counts: Mapping[str, int]) -> None:
    """Writes one row per measure to a new folder."""
    spark.createDataFrame([(job, k, v) for k, v in counts.items()], SUMMARY_SCHEMA).coalesce(1).write.parquet(path)


def read_summaries(spark: SparkSession, *paths: str) -> DataFrame:
    """The stored measures of several runs."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*paths)
