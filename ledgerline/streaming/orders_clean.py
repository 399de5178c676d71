"""Cleaning order lines as they arrive, with rules fitted beforehand in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import apply_cleaning_rules
from ledgerline.plans.orders import APPLY_CLEANING_RULES_SQL, CLEAN_COLUMNS, fit_history_rules
from ledgerline.session import run_dir, stream_location
from ledgerline.streaming.runner import run_available


def run_orders_stream_clean(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Cleans every streamed line with the fixed ``rules`` and appends it to ``output``.

    Each line is cleaned on its own (a stream-static join to the small rules tables and a
    projection), so no state is kept and the rules never change during the stream. The
    file sink and checkpoint make each line land exactly once across restarts.
    """
    schema = spark.read.option("pathGlobFilter", file_glob or "*").parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    cleaned = apply_cleaning_rules(reader.parquet(source), rules).select(*CLEAN_COLUMNS)
    writer = cleaned.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    run_available(writer)
    return spark.read.schema(cleaned.schema).parquet(output).select(*CLEAN_COLUMNS)


def orders_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines streamed and cleaned with rules fitted on the history in batch."""
    rules = fit_history_rules(spark, tables_dir)
    work = run_dir(spark, "orders_stream_clean")
    source, file_glob = stream_location(spark, tables_dir, "raw_orders")
    return run_orders_stream_clean(
        spark, source, rules, f"{work}/checkpoint", f"{work}/output", file_glob=file_glob
    )


# Every streamed line cleaned with the history's rules, as a batch statement.
ORDERS_STREAM_CLEAN_SQL = APPLY_CLEANING_RULES_SQL.replace(
    "FROM nf CROSS JOIN b)", "FROM pf CROSS JOIN b)"
).replace(
    "c AS (SELECT order_id", "pf AS (SELECT p.*, COALESCE(p.price, med.m, fb.f) AS fprice FROM p LEFT JOIN med ON p.category = med.category CROSS JOIN fb),\nc AS (SELECT order_id"
)
